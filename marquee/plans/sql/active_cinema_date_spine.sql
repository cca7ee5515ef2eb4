SELECT f.film_name, d.film_date, c.cinema_code, c.cinema_name, c.vista_cinema_name
FROM (SELECT '星河彼岸' AS film_name) f
CROSS JOIN (SELECT DISTINCT film_date FROM date_rules WHERE fetch_date = DATE '2025-06-14') d
CROSS JOIN (SELECT * FROM cinemas WHERE op_status = 1) c
