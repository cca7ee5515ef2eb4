SELECT own_cinema_code AS cinema_code, own_cinema_name AS cinema_name,
  compete_cinema_code, compete_cinema_name
FROM rival_links WHERE own_cinema_code IN (SELECT cinema_code FROM cinemas WHERE op_status = 1)
