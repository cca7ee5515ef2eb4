SELECT pos_cinema_name, count(*) AS rows, count(DISTINCT session_id) AS screenings,
  min(export_date) AS first_export, max(export_date) AS last_export
FROM session_exports e
WHERE NOT EXISTS (SELECT 1 FROM cinemas c WHERE c.vista_cinema_name = e.pos_cinema_name)
GROUP BY pos_cinema_name
