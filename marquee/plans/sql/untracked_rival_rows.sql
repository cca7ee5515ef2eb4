WITH codes AS (
  SELECT compete_cinema_code FROM rival_film_sheet UNION SELECT compete_cinema_code FROM rival_total_sheet)
SELECT c.compete_cinema_code,
  (SELECT count(*) FROM rival_film_sheet f WHERE f.compete_cinema_code = c.compete_cinema_code) AS film_rows,
  (SELECT count(*) FROM rival_total_sheet t WHERE t.compete_cinema_code = c.compete_cinema_code) AS total_rows
FROM codes c WHERE c.compete_cinema_code NOT IN (SELECT compete_cinema_code FROM rival_links)
