-- Crude death rate per 100,000 by year, province and cause group, 2005-2021, both sexes, all ages.
WITH d AS (SELECT DISTINCT * FROM deaths WHERE anio BETWEEN 2005 AND 2021),
k AS (
  SELECT anio, cantidad,
    CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS IDPROV,
    CASE WHEN c >= 'I00' AND c <= 'I99' AND c <> 'I46' THEN 'CV'
         WHEN c >= 'C00' AND c <= 'D48' THEN 'TUM'
         WHEN (c >= 'A00' AND c <= 'B99') OR (c >= 'J00' AND c <= 'J22') OR (c >= 'G00' AND c <= 'G03') THEN 'INF'
         WHEN (c >= 'V01' AND c <= 'V99') OR (c >= 'W00' AND c <= 'Y98') THEN 'CE'
         ELSE 'TLD' END AS grupo
  FROM (SELECT *, substr(upper(trim(cie10_causa_id)), 1, 3) AS c FROM d)
),
g AS (
  SELECT anio, IDPROV, grupo, CASE WHEN count(cantidad) = count(*) THEN sum(cantidad) END AS n
  FROM k WHERE IDPROV NOT IN ('98', '99') GROUP BY ALL
),
provs AS (SELECT DISTINCT anio, IDPROV FROM g),
causes AS (SELECT unnest(['CE', 'CV', 'INF', 'TLD', 'TUM']) AS causa),
pop AS (
  SELECT ano AS anio, lpad(CAST(codigo AS VARCHAR), 2, '0') AS IDPROV, sum(poblacion) AS poblacion
  FROM population_history
  WHERE codigo <> 1 AND sexo = 'Ambos sexos' AND try_cast(split_part(gredad, '.', 1) AS INTEGER) BETWEEN 1 AND 17
  GROUP BY ALL
)
SELECT p.anio, p.IDPROV, c.causa,
       CAST(CASE WHEN g.grupo IS NULL THEN 0 ELSE g.n END AS BIGINT) AS defunciones,
       CAST(pp.poblacion AS BIGINT) AS poblacion,
       CASE WHEN pp.poblacion <> 0 THEN (CASE WHEN g.grupo IS NULL THEN 0 ELSE g.n END) * 100000.0 / pp.poblacion END AS tasa
FROM provs p CROSS JOIN causes c
LEFT JOIN g ON g.anio = p.anio AND g.IDPROV = p.IDPROV AND g.grupo = c.causa
LEFT JOIN pop pp ON pp.anio = p.anio AND pp.IDPROV = p.IDPROV
