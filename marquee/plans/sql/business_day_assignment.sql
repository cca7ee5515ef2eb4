WITH pairs AS (SELECT DISTINCT session_id, show_time FROM session_exports),
parsed AS (SELECT *, CASE WHEN regexp_full_match(show_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
  THEN try_strptime(show_time, '%Y-%m-%d %H:%M:%S') END AS show_ts FROM pairs)
SELECT session_id, show_time, show_ts, CAST(show_ts - INTERVAL 6 HOUR AS DATE) AS business_day,
  CAST(hour(show_ts) AS INTEGER) AS show_hour
FROM parsed WHERE show_ts IS NOT NULL
