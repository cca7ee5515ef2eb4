WITH latest AS (SELECT * FROM session_exports WHERE is_latest = '是'),
versions AS (SELECT *, count(*) AS copies FROM latest GROUP BY ALL)
SELECT export_date, session_id, sum(copies)::BIGINT AS latest_rows, count(*) AS versions,
  min(people) AS people_min, max(people) AS people_max
FROM versions GROUP BY export_date, session_id HAVING count(*) >= 2
