SELECT * FROM session_exports
WHERE export_date = DATE '2025-06-14' AND status = '开启' AND is_latest = '是'
