SELECT session_id, export_date, updated_at, is_latest, people, copies FROM (
  SELECT *, count(*) AS copies FROM session_exports GROUP BY ALL) WHERE copies >= 2
