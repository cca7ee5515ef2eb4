WITH own AS (SELECT DISTINCT * FROM report_history WHERE compete_cinema_code = '')
SELECT film_name, film_date, fetch_date, CAST(film_date - fetch_date AS INTEGER) AS days_ahead,
  count(DISTINCT cinema_code) AS cinemas, sum(bo) AS bo, sum(people)::BIGINT AS people, sum(session)::BIGINT AS session
FROM own GROUP BY film_name, film_date, fetch_date
