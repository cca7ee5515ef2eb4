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
SELECT film_key AS film_name, business_day, CAST(business_day - export_date AS INTEGER) AS days_ahead,
  coalesce(sum(people), 0)::BIGINT AS people,
  CAST(coalesce(sum(CAST(bo AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS bo,
  count(DISTINCT session_id) AS screenings, count(DISTINCT pos_cinema_name) AS cinemas
FROM exports_parsed
WHERE show_ts IS NOT NULL AND status = '开启' AND is_latest = '是' AND film_name IS NOT NULL
GROUP BY ALL
