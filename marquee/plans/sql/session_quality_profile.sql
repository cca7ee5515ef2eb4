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
d AS (SELECT export_date, count(*) - count(*) AS z FROM session_exports GROUP BY ALL),
distinct_rows AS (SELECT export_date, count(*) AS n FROM (SELECT DISTINCT * FROM session_exports) GROUP BY ALL)
SELECT e.export_date, count(*) AS rows, (count(*) - any_value(dr.n))::BIGINT AS repeats,
  count(*) FILTER (WHERE show_ts IS NULL) AS bad_time,
  count(*) FILTER (WHERE pos_cinema_name IS NULL) AS null_cinema,
  count(*) FILTER (WHERE pos_cinema_name IS NOT NULL AND pos_cinema_name NOT IN
    (SELECT vista_cinema_name FROM cinemas WHERE vista_cinema_name IS NOT NULL)) AS unknown_cinema,
  count(*) FILTER (WHERE film_name IS NULL) AS null_title,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('开启', '关闭')) AS odd_status,
  count(*) FILTER (WHERE is_latest IS NULL OR is_latest NOT IN ('是', '否')) AS odd_flag,
  count(*) FILTER (WHERE bo IS NULL) AS null_bo,
  count(*) FILTER (WHERE people IS NULL) AS null_people,
  count(*) FILTER (WHERE seats = 0) AS zero_seats
FROM exports_parsed e JOIN distinct_rows dr USING (export_date)
GROUP BY e.export_date
