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
days AS (SELECT DISTINCT film_date FROM date_rules WHERE fetch_date = DATE '2025-06-14'),
kept AS (
  SELECT * FROM exports_parsed
  WHERE export_date = DATE '2025-06-14' AND show_ts IS NOT NULL AND status = '开启' AND is_latest = '是'
    AND business_day IN (SELECT film_date FROM days)
),
film AS (
  SELECT business_day AS film_date, pos_cinema_name, film_key AS film_name,
    CAST(coalesce(sum(CAST(bo AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS bo,
    coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
    count(*) AS session
  FROM kept WHERE pos_cinema_name IS NOT NULL AND film_name IS NOT NULL AND film_key IN ('星河彼岸')
  GROUP BY ALL
),
total AS (SELECT business_day AS film_date, pos_cinema_name, count(*) AS cinema_session
  FROM kept WHERE pos_cinema_name IS NOT NULL GROUP BY ALL)
SELECT f.*, t.cinema_session FROM film f JOIN total t USING (film_date, pos_cinema_name)
