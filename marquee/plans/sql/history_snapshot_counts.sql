SELECT film_name, count(*) AS total_rows,
  count(*) FILTER (WHERE fetch_date = DATE '2025-05-30') AS today_rows,
  count(DISTINCT fetch_date) AS run_dates, count(*) FILTER (WHERE fetch_date = DATE '2025-05-30') > 0 AS stored_today
FROM report_history GROUP BY film_name
