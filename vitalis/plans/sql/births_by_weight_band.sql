-- Births per year and province with one column per birth-weight band, 0 where none.
WITH b AS (
  SELECT CAST(2000 + CAST(regexp_extract(archivo, '(\d\d)', 1) AS INTEGER) AS INTEGER) AS ANIO, PROVRES, IPESONAC,
         CASE WHEN regexp_matches(coalesce(trim(CUENTA), ''), '^[0-9]+$') THEN try_cast(trim(CUENTA) AS BIGINT) END AS n,
         substr(IPESONAC, 1, 1) AS d
  FROM (SELECT DISTINCT * FROM birth_records WHERE PROVRES IS DISTINCT FROM 'PROVRES')
)
SELECT ANIO, PROVRES,
  CAST(coalesce(sum(n) FILTER (WHERE d = '1'), 0) AS BIGINT) AS p1,
  CAST(coalesce(sum(n) FILTER (WHERE d = '2'), 0) AS BIGINT) AS p2,
  CAST(coalesce(sum(n) FILTER (WHERE d = '3'), 0) AS BIGINT) AS p3,
  CAST(coalesce(sum(n) FILTER (WHERE d = '4'), 0) AS BIGINT) AS p4,
  CAST(coalesce(sum(n) FILTER (WHERE d = '9'), 0) AS BIGINT) AS p9,
  CAST(coalesce(sum(n) FILTER (WHERE IPESONAC IS NULL), 0) AS BIGINT) AS sin_dato
FROM b GROUP BY ANIO, PROVRES
