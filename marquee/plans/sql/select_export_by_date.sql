SELECT * FROM session_exports WHERE export_date = DATE '2025-06-14'
