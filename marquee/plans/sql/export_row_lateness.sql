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
)
SELECT export_date, count(*) AS rows,
  max(epoch_us(CAST(export_date AS TIMESTAMP)) - epoch_us(updated_at)) / 3.6e9 AS lag_hours_max,
  avg(epoch_us(CAST(export_date AS TIMESTAMP)) - epoch_us(updated_at)) / 3.6e9 AS lag_hours_avg,
  count(*) FILTER (WHERE updated_at < CAST(export_date - INTERVAL 1 DAY AS TIMESTAMP)) AS stale,
  count(*) FILTER (WHERE show_ts IS NOT NULL AND business_day < export_date) AS after_show
FROM exports_parsed GROUP BY export_date
