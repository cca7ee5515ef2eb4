WITH r AS (
  SELECT regexp_replace(film_name, '（.*?）|\(.*?\)|[\s\p{Z}\x0b\x1c-\x1f\x85]+', '', 'g') AS film_name
  FROM session_exports WHERE status = '开启' AND is_latest = '是' AND film_name IS NOT NULL),
c AS (SELECT film_name, count(*) AS rows_est FROM r GROUP BY ALL)
SELECT film_name, rows_est, rows_est / (SELECT count(*) FROM r) AS share_est FROM c
WHERE rows_est / (SELECT count(*) FROM r) >= 0.05
