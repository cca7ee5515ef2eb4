WITH RECURSIVE edges AS (SELECT DISTINCT own_cinema_code AS own, compete_cinema_code AS rival FROM rival_links),
reach(own, label) AS (
  SELECT own, own FROM edges
  UNION
  SELECT e2.own, r.label FROM reach r JOIN edges e1 ON e1.own = r.own JOIN edges e2 ON e2.rival = e1.rival),
own_label AS (SELECT own, min(label) AS market FROM reach GROUP BY own),
nodes AS (
  SELECT 'own' AS kind, own AS code, market FROM own_label
  UNION ALL
  SELECT 'rival', e.rival, min(o.market) FROM edges e JOIN own_label o USING (own) GROUP BY e.rival)
SELECT kind, code, market, count(*) OVER (PARTITION BY market) AS size FROM nodes
