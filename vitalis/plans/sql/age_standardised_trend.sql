-- Directly standardised death rates per province and cause for every year 2005-2021 (2010 national standard).
WITH crude AS (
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
),
d AS (SELECT DISTINCT * FROM deaths WHERE anio BETWEEN 2005 AND 2021),
k AS (
  SELECT anio, cantidad, grupo_edad AS EDAD,
    CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS IDPROV,
    CASE WHEN c >= 'I00' AND c <= 'I99' AND c <> 'I46' THEN 'CV'
         WHEN c >= 'C00' AND c <= 'D48' THEN 'TUM'
         WHEN (c >= 'A00' AND c <= 'B99') OR (c >= 'J00' AND c <= 'J22') OR (c >= 'G00' AND c <= 'G03') THEN 'INF'
         WHEN (c >= 'V01' AND c <= 'V99') OR (c >= 'W00' AND c <= 'Y98') THEN 'CE'
         ELSE 'TLD' END AS causa
  FROM (SELECT *, substr(upper(trim(cie10_causa_id)), 1, 3) AS c FROM d)
),
bd AS (
  SELECT anio, IDPROV, EDAD, causa, CASE WHEN count(cantidad) = count(*) THEN sum(cantidad) END AS n
  FROM k WHERE IDPROV NOT IN ('98', '99') AND EDAD IN ('01.De a 0  a 14 anios', '02.De 15 a 34 anios', '03.De 35 a 54 anios', '04.De 55 a 74 anios', '05.De 75 anios y mas') GROUP BY ALL
),
bands AS (SELECT unnest(['01.De a 0  a 14 anios', '02.De 15 a 34 anios', '03.De 35 a 54 anios', '04.De 55 a 74 anios', '05.De 75 anios y mas']) AS EDAD),
pop AS (
  SELECT ano AS anio, lpad(CAST(codigo AS VARCHAR), 2, '0') AS IDPROV,
    CASE WHEN o BETWEEN 1 AND 3 THEN '01.De a 0  a 14 anios' WHEN o BETWEEN 4 AND 7 THEN '02.De 15 a 34 anios'
         WHEN o BETWEEN 8 AND 11 THEN '03.De 35 a 54 anios' WHEN o BETWEEN 12 AND 15 THEN '04.De 55 a 74 anios'
         ELSE '05.De 75 anios y mas' END AS EDAD, sum(poblacion) AS p
  FROM (SELECT *, try_cast(split_part(gredad, '.', 1) AS INTEGER) AS o FROM population_history)
  WHERE codigo <> 1 AND sexo = 'Ambos sexos' AND o BETWEEN 1 AND 17 GROUP BY ALL
),
std AS (
WITH r AS (
  SELECT *, try_cast(split_part(gredad, '.', 1) AS INTEGER) AS o FROM population_history
  WHERE codigo = 1 AND sexo = 'Ambos sexos' AND ano IN (2000, 2010)
)
SELECT ano, min(codigo) AS codigo, min(localidad) AS localidad,
  CASE WHEN o BETWEEN 1 AND 3 THEN '01.De a 0  a 14 anios' WHEN o BETWEEN 4 AND 7 THEN '02.De 15 a 34 anios'
       WHEN o BETWEEN 8 AND 11 THEN '03.De 35 a 54 anios' WHEN o BETWEEN 12 AND 15 THEN '04.De 55 a 74 anios'
       WHEN o BETWEEN 16 AND 17 THEN '05.De 75 anios y mas' END AS EDAD,
  min(sexo) AS sexo, CAST(sum(poblacion) AS BIGINT) AS poblacion
FROM r GROUP BY ano, EDAD
),
w AS (SELECT EDAD, poblacion * 1.0 / sum(poblacion) OVER () AS w FROM std WHERE ano = 2010 AND EDAD IN ('01.De a 0  a 14 anios', '02.De 15 a 34 anios', '03.De 35 a 54 anios', '04.De 55 a 74 anios', '05.De 75 anios y mas')),
cells AS (
  SELECT c.anio, c.IDPROV, c.causa, b.EDAD, coalesce(bd.n, 0) AS n, pop.p, w.w
  FROM crude c CROSS JOIN bands b
  LEFT JOIN bd ON bd.anio = c.anio AND bd.IDPROV = c.IDPROV AND bd.causa = c.causa AND bd.EDAD = b.EDAD
  LEFT JOIN pop ON pop.anio = c.anio AND pop.IDPROV = c.IDPROV AND pop.EDAD = b.EDAD
  LEFT JOIN w ON w.EDAD = b.EDAD
),
adj AS (
  SELECT anio, IDPROV, causa,
    CASE WHEN count(CASE WHEN p <> 0 THEN n * 100000.0 / p END * w) = count(*)
         THEN sum(CASE WHEN p <> 0 THEN n * 100000.0 / p END * w) END AS tasa_ajustada
  FROM cells GROUP BY ALL
)
SELECT c.anio, c.IDPROV, c.causa, c.defunciones, c.tasa AS tasa_cruda, a.tasa_ajustada
FROM crude c LEFT JOIN adj a USING (anio, IDPROV, causa)
