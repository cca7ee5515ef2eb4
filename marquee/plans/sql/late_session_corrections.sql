WITH state AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY session_id
      ORDER BY export_date DESC, coalesce(is_latest = '是', false) DESC, updated_at DESC,
        people DESC NULLS LAST, bo DESC NULLS LAST, seats DESC NULLS LAST,
        occupancy DESC NULLS LAST, status DESC NULLS LAST, is_latest DESC NULLS LAST,
        show_time DESC NULLS LAST, film_name DESC NULLS LAST, hall_name DESC NULLS LAST,
        pos_cinema_name DESC NULLS LAST) AS rn
    FROM session_exports
  ) WHERE rn = 1
),
readable AS (
  SELECT * FROM (
    SELECT *, CAST(show_ts - INTERVAL 6 HOUR AS DATE) AS business_day, row_number() OVER (
      PARTITION BY session_id
      ORDER BY export_date DESC, coalesce(is_latest = '是', false) DESC, updated_at DESC,
        people DESC NULLS LAST, bo DESC NULLS LAST, seats DESC NULLS LAST,
        occupancy DESC NULLS LAST, status DESC NULLS LAST, is_latest DESC NULLS LAST,
        show_time DESC NULLS LAST, film_name DESC NULLS LAST, hall_name DESC NULLS LAST,
        pos_cinema_name DESC NULLS LAST) AS rn
    FROM (
      SELECT *, CASE WHEN regexp_full_match(show_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
        THEN try_strptime(show_time, '%Y-%m-%d %H:%M:%S') END AS show_ts
      FROM session_exports)
    WHERE show_ts IS NOT NULL
  ) WHERE rn = 1
),
final AS (SELECT s.session_id, r.business_day, s.export_date AS late_export, s.people AS people_after, s.bo AS bo_after
  FROM state s JOIN readable r USING (session_id) WHERE s.export_date > r.business_day),
early AS (
  SELECT e.*, row_number() OVER (
    PARTITION BY e.session_id
    ORDER BY e.export_date DESC, coalesce(e.is_latest = '是', false) DESC, e.updated_at DESC,
      e.people DESC NULLS LAST, e.bo DESC NULLS LAST, e.seats DESC NULLS LAST,
      e.occupancy DESC NULLS LAST, e.status DESC NULLS LAST, e.is_latest DESC NULLS LAST,
      e.show_time DESC NULLS LAST, e.film_name DESC NULLS LAST, e.hall_name DESC NULLS LAST,
      e.pos_cinema_name DESC NULLS LAST) AS rn
  FROM session_exports e JOIN final f ON f.session_id = e.session_id AND e.export_date <= f.business_day)
SELECT f.session_id, f.business_day, f.late_export, o.people AS people_before, f.people_after,
  f.people_after - o.people AS people_change, o.bo AS bo_before, f.bo_after
FROM final f JOIN early o ON o.session_id = f.session_id AND o.rn = 1
