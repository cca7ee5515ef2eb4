WITH c AS (SELECT *, count(*) AS copies FROM report_history GROUP BY ALL)
SELECT fetch_date, film_name, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows, max(copies) AS max_copies,
  max(copies) > 1 AS repeated
FROM c GROUP BY fetch_date, film_name
