WITH r AS (
  SELECT CASE WHEN compete_cinema_code = '' THEN cinema_code ELSE compete_cinema_code END AS code,
    film_date, fetch_date, cinema_session FROM report_history),
last AS (SELECT code, film_date, max(fetch_date) AS fetch_date FROM r GROUP BY ALL),
day AS (SELECT r.code, r.film_date, max(r.cinema_session) AS day_sessions
  FROM r JOIN last USING (code, film_date, fetch_date) GROUP BY ALL)
SELECT code, count(*) AS days, avg(day_sessions) AS avg_session, max(day_sessions)::BIGINT AS max_session
FROM day GROUP BY code
