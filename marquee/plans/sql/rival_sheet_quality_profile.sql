WITH base AS (SELECT * FROM rival_film_sheet),
dr AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM base) GROUP BY ALL)
SELECT b.source_file, count(*) AS rows, (count(*) - any_value(dr.n))::BIGINT AS repeats,
  count(*) FILTER (WHERE b.compete_cinema_code NOT IN (SELECT compete_cinema_code FROM rival_links)) AS untracked,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(b.film_date, '\d{4}-\d{2}-\d{2}'), false)
                     OR NOT coalesce(regexp_full_match(b.fetch_date, '\d{4}-\d{2}-\d{2}'), false)) AS non_iso_dates,
  count(*) FILTER (WHERE (b.film_date IS NOT NULL AND (CASE WHEN b.film_date IS NULL THEN NULL
    WHEN regexp_full_match(b.film_date, '\d{5}') THEN DATE '1899-12-30' + CAST(b.film_date AS INTEGER)
    WHEN regexp_full_match(b.film_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(b.film_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(b.film_date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(b.film_date, '%Y/%m/%d') AS DATE)
    WHEN regexp_full_match(b.film_date, '\d{8}') THEN CAST(try_strptime(b.film_date, '%Y%m%d') AS DATE)
    WHEN regexp_full_match(b.film_date, '\d{4}-\d{2}-\d{2} 00:00:00') THEN CAST(try_strptime(left(b.film_date, 10), '%Y-%m-%d') AS DATE)
  END) IS NULL)
                      OR (b.fetch_date IS NOT NULL AND (CASE WHEN b.fetch_date IS NULL THEN NULL
    WHEN regexp_full_match(b.fetch_date, '\d{5}') THEN DATE '1899-12-30' + CAST(b.fetch_date AS INTEGER)
    WHEN regexp_full_match(b.fetch_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(b.fetch_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(b.fetch_date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(b.fetch_date, '%Y/%m/%d') AS DATE)
    WHEN regexp_full_match(b.fetch_date, '\d{8}') THEN CAST(try_strptime(b.fetch_date, '%Y%m%d') AS DATE)
    WHEN regexp_full_match(b.fetch_date, '\d{4}-\d{2}-\d{2} 00:00:00') THEN CAST(try_strptime(left(b.fetch_date, 10), '%Y-%m-%d') AS DATE)
  END) IS NULL)) AS bad_dates,
  count(*) FILTER (WHERE b.avg_price = '-') AS dash_price,
  count(*) FILTER (WHERE b.occupancy = '-') AS dash_occupancy,
  count(*) FILTER (WHERE b.bo_wan IS NULL) AS null_bo
FROM base b JOIN dr USING (source_file) GROUP BY b.source_file
