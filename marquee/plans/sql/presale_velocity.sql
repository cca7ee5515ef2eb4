SELECT export_date, business_day, pos_cinema_name, film_name, people, prev_export_date, change,
  CAST(export_date - prev_export_date AS INTEGER) AS days_between,
  CAST(business_day - export_date AS INTEGER) AS days_ahead,
  change / CAST(export_date - prev_export_date AS DOUBLE) AS tickets_per_day
FROM (
WITH exports_parsed AS (
  SELECT *,
    CAST(show_ts - INTERVAL 6 HOUR AS DATE) AS business_day,
    regexp_replace(film_name, '（.*?）|\(.*?\)|[\s\p{Z}\x0b\x1c-\x1f\x85]+', '', 'g') AS film_key
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(show_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
           THEN try_strptime(show_time, '%Y-%m-%d %H:%M:%S') END AS show_ts
    FROM session_exports
  )
),
totals AS (
  SELECT export_date, business_day, pos_cinema_name, film_key AS film_name, coalesce(sum(people), 0)::BIGINT AS people
  FROM exports_parsed
  WHERE show_ts IS NOT NULL AND status = '开启' AND is_latest = '是' AND pos_cinema_name IS NOT NULL
    AND film_name IS NOT NULL
  GROUP BY ALL)
SELECT *, people - prev_people AS change FROM (
  SELECT export_date, business_day, pos_cinema_name, film_name, people,
    lag(export_date) OVER w AS prev_export_date, lag(people) OVER w AS prev_people
  FROM totals WINDOW w AS (PARTITION BY business_day, pos_cinema_name, film_name ORDER BY export_date))
)
