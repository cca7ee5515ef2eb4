WITH l AS (SELECT * FROM rival_links)
SELECT l.compete_cinema_code, count(*) AS listings, count(DISTINCT l.own_cinema_code) AS own_cinemas,
  (count(*) - count(DISTINCT (l.own_cinema_code, l.compete_cinema_code)))::BIGINT AS repeated_links,
  count(DISTINCT l.own_cinema_code) FILTER (WHERE c.cinema_code IS NULL) AS unknown_owns,
  count(DISTINCT l.own_cinema_code) FILTER (WHERE c.cinema_code IS NOT NULL AND c.op_status <> 1) AS inactive_owns,
  bool_or(l.compete_cinema_code IN (SELECT cinema_code FROM baselines)) AS has_baseline
FROM l LEFT JOIN cinemas c ON c.cinema_code = l.own_cinema_code GROUP BY l.compete_cinema_code
