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
state AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY session_id
      ORDER BY export_date DESC, coalesce(is_latest = '是', false) DESC, updated_at DESC,
        coalesce(people, -1) DESC, coalesce(bo, -1) DESC, coalesce(seats, -1) DESC,
        coalesce(occupancy, -1) DESC, coalesce(status, '') DESC, coalesce(is_latest, '') DESC,
        coalesce(show_time, '') DESC, coalesce(film_name, '') DESC, coalesce(hall_name, '') DESC,
        coalesce(pos_cinema_name, '') DESC) AS rn
    FROM session_exports
  ) WHERE rn = 1
),
state_parsed AS (
  SELECT *,
    CAST(show_ts - INTERVAL 6 HOUR AS DATE) AS business_day,
    regexp_replace(film_name, '（.*?）|\(.*?\)|[\s\p{Z}\x0b\x1c-\x1f\x85]+', '', 'g') AS film_key
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(show_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
           THEN try_strptime(show_time, '%Y-%m-%d %H:%M:%S') END AS show_ts
    FROM state
  )
),
open_state AS (SELECT * FROM state_parsed WHERE show_ts IS NOT NULL AND status = '开启'),
triangle AS (
  SELECT pos_cinema_name, film_key AS film_name, business_day, export_date,
    CAST(business_day - export_date AS INTEGER) AS days_ahead,
    CAST(CAST(coalesce(sum(CAST(bo AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS DOUBLE) AS bo
  FROM exports_parsed
  WHERE show_ts IS NOT NULL AND status = '开启' AND is_latest = '是' AND pos_cinema_name IS NOT NULL
    AND film_name IS NOT NULL
  GROUP BY ALL
  HAVING CAST(business_day - export_date AS INTEGER) >= 0
),
final AS (
  SELECT pos_cinema_name, film_key AS film_name, business_day, sum(bo) AS final_bo
  FROM open_state
  WHERE pos_cinema_name IS NOT NULL AND film_name IS NOT NULL
    AND business_day < (SELECT max(export_date) FROM session_exports)
  GROUP BY ALL
),
cut AS (SELECT max(business_day) - 6 AS cutoff FROM final),
factors AS (
  SELECT t.days_ahead, sum(f.final_bo) / sum(t.bo) AS factor
  FROM triangle t JOIN final f USING (pos_cinema_name, film_name, business_day)
  WHERE t.business_day < (SELECT cutoff FROM cut)
  GROUP BY t.days_ahead HAVING sum(t.bo) > 0
),
held AS (
  SELECT t.days_ahead, t.bo, f.final_bo,
    coalesce(k.factor, (SELECT max_by(factor, days_ahead) FROM factors)) AS factor
  FROM triangle t JOIN final f USING (pos_cinema_name, film_name, business_day)
  LEFT JOIN factors k USING (days_ahead)
  WHERE t.business_day >= (SELECT cutoff FROM cut)
)
SELECT days_ahead, count(*) AS cells, any_value(factor) AS factor,
  avg(abs(bo * factor - final_bo)) AS model_mae, avg(abs(bo - final_bo)) AS naive_mae,
  sum(abs(bo * factor - final_bo)) / sum(final_bo) AS model_wape,
  sum(abs(bo - final_bo)) / sum(final_bo) AS naive_wape
FROM held GROUP BY days_ahead
