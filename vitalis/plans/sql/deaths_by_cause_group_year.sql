-- National deaths per year and cause group, provinces 98 and 99 left out.
WITH d AS (SELECT DISTINCT * FROM deaths),
k AS (
  SELECT anio, cantidad,
    CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS prov,
    CASE WHEN c >= 'I00' AND c <= 'I99' AND c <> 'I46' THEN 'CV'
         WHEN c >= 'C00' AND c <= 'D48' THEN 'TUM'
         WHEN (c >= 'A00' AND c <= 'B99') OR (c >= 'J00' AND c <= 'J22') OR (c >= 'G00' AND c <= 'G03') THEN 'INF'
         WHEN (c >= 'V01' AND c <= 'V99') OR (c >= 'W00' AND c <= 'Y98') THEN 'CE'
         ELSE 'TLD' END AS grupo
  FROM (SELECT *, substr(upper(trim(cie10_causa_id)), 1, 3) AS c FROM d)
)
SELECT anio, grupo, CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS defunciones, count(*) AS filas
FROM k WHERE prov NOT IN ('98', '99') GROUP BY anio, grupo
