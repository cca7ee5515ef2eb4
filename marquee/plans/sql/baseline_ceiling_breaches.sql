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
rival_film_clean AS (
  SELECT compete_cinema_code, compete_cinema_name, film_name,
    CAST(CAST(bo_wan AS DECIMAL(28,8)) * 10000 AS DECIMAL(18,2)) AS bo,
    CAST(session AS BIGINT) AS session,
    CAST(people AS BIGINT) AS people,
    CASE WHEN avg_price = '-' THEN 0.0 ELSE CAST(avg_price AS DOUBLE) END AS avg_price,
    CASE WHEN occupancy = '-' THEN 0.0 ELSE CAST(occupancy AS DOUBLE) * 100 END AS occupancy,
    CASE WHEN film_date IS NULL THEN NULL
    WHEN regexp_full_match(film_date, '\d{5}') THEN DATE '1899-12-30' + CAST(film_date AS INTEGER)
    WHEN regexp_full_match(film_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(film_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(film_date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(film_date, '%Y/%m/%d') AS DATE)
    WHEN regexp_full_match(film_date, '\d{8}') THEN CAST(try_strptime(film_date, '%Y%m%d') AS DATE)
    WHEN regexp_full_match(film_date, '\d{4}-\d{2}-\d{2} 00:00:00') THEN CAST(try_strptime(left(film_date, 10), '%Y-%m-%d') AS DATE)
  END AS film_date,
    CASE WHEN fetch_date IS NULL THEN NULL
    WHEN regexp_full_match(fetch_date, '\d{5}') THEN DATE '1899-12-30' + CAST(fetch_date AS INTEGER)
    WHEN regexp_full_match(fetch_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(fetch_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(fetch_date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(fetch_date, '%Y/%m/%d') AS DATE)
    WHEN regexp_full_match(fetch_date, '\d{8}') THEN CAST(try_strptime(fetch_date, '%Y%m%d') AS DATE)
    WHEN regexp_full_match(fetch_date, '\d{4}-\d{2}-\d{2} 00:00:00') THEN CAST(try_strptime(left(fetch_date, 10), '%Y-%m-%d') AS DATE)
  END AS fetch_date,
    source_file, avg_price AS raw_avg_price
  FROM rival_film_sheet
  WHERE compete_cinema_code IN (SELECT compete_cinema_code FROM rival_links)
),
rival_total_clean AS (
  SELECT compete_cinema_code, compete_cinema_name,
    CAST(session AS BIGINT) AS session,
    CASE WHEN film_date IS NULL THEN NULL
    WHEN regexp_full_match(film_date, '\d{5}') THEN DATE '1899-12-30' + CAST(film_date AS INTEGER)
    WHEN regexp_full_match(film_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(film_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(film_date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(film_date, '%Y/%m/%d') AS DATE)
    WHEN regexp_full_match(film_date, '\d{8}') THEN CAST(try_strptime(film_date, '%Y%m%d') AS DATE)
    WHEN regexp_full_match(film_date, '\d{4}-\d{2}-\d{2} 00:00:00') THEN CAST(try_strptime(left(film_date, 10), '%Y-%m-%d') AS DATE)
  END AS film_date,
    CASE WHEN fetch_date IS NULL THEN NULL
    WHEN regexp_full_match(fetch_date, '\d{5}') THEN DATE '1899-12-30' + CAST(fetch_date AS INTEGER)
    WHEN regexp_full_match(fetch_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(fetch_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(fetch_date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(fetch_date, '%Y/%m/%d') AS DATE)
    WHEN regexp_full_match(fetch_date, '\d{8}') THEN CAST(try_strptime(fetch_date, '%Y%m%d') AS DATE)
    WHEN regexp_full_match(fetch_date, '\d{4}-\d{2}-\d{2} 00:00:00') THEN CAST(try_strptime(left(fetch_date, 10), '%Y-%m-%d') AS DATE)
  END AS fetch_date
  FROM rival_total_sheet
  WHERE compete_cinema_code IN (SELECT compete_cinema_code FROM rival_links)
),
params AS (SELECT DATE '2025-06-14' AS as_of),
films AS (SELECT unnest(['星河彼岸']) AS film_name),
days AS (SELECT DISTINCT film_date FROM date_rules WHERE fetch_date = DATE '2025-06-14'),
kept AS (
  SELECT * FROM exports_parsed
  WHERE export_date = DATE '2025-06-14' AND show_ts IS NOT NULL AND status = '开启' AND is_latest = '是'
    AND business_day IN (SELECT film_date FROM days)
),
own_film AS (
  SELECT business_day, pos_cinema_name, film_key,
    coalesce(sum(CAST(bo AS DECIMAL(18,2))), 0) AS bo, coalesce(sum(people), 0) AS people,
    coalesce(sum(seats), 0) AS seats, count(*) AS session
  FROM kept WHERE pos_cinema_name IS NOT NULL AND film_name IS NOT NULL
    AND film_key IN (SELECT film_name FROM films)
  GROUP BY ALL
),
own_total AS (
  SELECT business_day, pos_cinema_name, count(*) AS cinema_session
  FROM kept WHERE pos_cinema_name IS NOT NULL GROUP BY ALL
),
active AS (SELECT * FROM cinemas WHERE op_status = 1),
own_rows AS (
  SELECT d.film_date, c.cinema_code, c.cinema_name, '' AS compete_cinema_code,
    '' AS compete_cinema_name, f.film_name, CAST(o.bo AS DOUBLE) AS bo, o.people, o.session,
    round_even(CAST(o.people AS DOUBLE) / NULLIF(CAST(o.seats AS DOUBLE), 0) * 10000, 0) / 100 AS occupancy,
    t.cinema_session, b.avg_session
  FROM active c CROSS JOIN days d CROSS JOIN films f
  LEFT JOIN own_film o ON o.business_day = d.film_date AND o.pos_cinema_name = c.vista_cinema_name
    AND o.film_key = f.film_name
  LEFT JOIN own_total t ON t.business_day = d.film_date AND t.pos_cinema_name = c.vista_cinema_name
  LEFT JOIN baselines b ON b.cinema_code = c.cinema_code
),
pairs AS (
  SELECT own_cinema_code AS cinema_code, own_cinema_name AS cinema_name, compete_cinema_code,
    compete_cinema_name
  FROM rival_links WHERE own_cinema_code IN (SELECT cinema_code FROM active)
),
rival_rows AS (
  SELECT d.film_date, p.cinema_code, p.cinema_name, p.compete_cinema_code, p.compete_cinema_name,
    f.film_name, CAST(r.bo AS DOUBLE) AS bo, r.people, r.session, r.occupancy,
    t.session AS cinema_session, b.avg_session
  FROM pairs p CROSS JOIN days d CROSS JOIN films f
  LEFT JOIN rival_film_clean r ON r.compete_cinema_code = p.compete_cinema_code
    AND r.film_date = d.film_date AND r.fetch_date = DATE '2025-06-14'
    AND regexp_replace(r.film_name, '（.*?）|\(.*?\)|[\s\p{Z}\x0b\x1c-\x1f\x85]+', '', 'g') = f.film_name
  LEFT JOIN rival_total_clean t ON t.compete_cinema_code = p.compete_cinema_code
    AND t.film_date = d.film_date AND t.fetch_date = DATE '2025-06-14'
  LEFT JOIN baselines b ON b.cinema_code = p.compete_cinema_code
),
unioned AS (SELECT * FROM own_rows UNION ALL SELECT * FROM rival_rows),
comparison AS (
  SELECT DATE '2025-06-14' AS fetch_date, film_date, coalesce(cinema_code, '') AS cinema_code,
    coalesce(cinema_name, '') AS cinema_name, coalesce(compete_cinema_code, '') AS compete_cinema_code,
    coalesce(compete_cinema_name, '') AS compete_cinema_name, film_name,
    coalesce(bo, 0.0) AS bo, coalesce(people, 0)::BIGINT AS people, coalesce(session, 0)::BIGINT AS session,
    coalesce(occupancy, 0.0) AS occupancy,
    coalesce(round_even(coalesce(bo, 0.0) / NULLIF(CAST(coalesce(people, 0) AS DOUBLE), 0) * 100, 0) / 100, 0.0) AS avg_price,
    coalesce(cinema_session, 0)::BIGINT AS cinema_session,
    coalesce(round_even(CAST(coalesce(session, 0) AS DOUBLE) / NULLIF(CAST(coalesce(cinema_session, 0) AS DOUBLE), 0) * 10000, 0) / 100, 0.0) AS session_percent,
    coalesce(avg_session, 0.0) AS avg_session
  FROM unioned
)
SELECT film_date, film_name, cinema_code, compete_cinema_code,
  CASE WHEN compete_cinema_code = '' THEN cinema_code ELSE compete_cinema_code END AS code,
  cinema_session, avg_session, cinema_session - avg_session AS excess
FROM comparison WHERE avg_session > 0 AND cinema_session > avg_session
