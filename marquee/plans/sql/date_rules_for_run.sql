SELECT DISTINCT film_date, CAST(film_date - DATE '2025-06-14' AS INTEGER) AS days_ahead
FROM date_rules WHERE fetch_date = DATE '2025-06-14'
