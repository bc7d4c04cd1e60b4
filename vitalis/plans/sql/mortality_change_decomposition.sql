-- The change in deaths since 2005 due to growth, ageing and risk: each of the six orders of change written out and averaged.
WITH k AS (
  SELECT anio, grupo_edad AS EDAD, coalesce(cantidad, 0) AS n, CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS IDPROV, CASE WHEN c >= 'I00' AND c <= 'I99' AND c <> 'I46' THEN 'CV'
         WHEN c >= 'C00' AND c <= 'D48' THEN 'TUM'
         WHEN (c >= 'A00' AND c <= 'B99') OR (c >= 'J00' AND c <= 'J22') OR (c >= 'G00' AND c <= 'G03') THEN 'INF'
         WHEN (c >= 'V01' AND c <= 'V99') OR (c >= 'W00' AND c <= 'Y98') THEN 'CE'
         ELSE 'TLD' END AS causa
  FROM (SELECT *, substr(upper(trim(cie10_causa_id)), 1, 3) AS c FROM (SELECT DISTINCT * FROM deaths))
),
d AS (SELECT anio, IDPROV, EDAD, causa, CAST(sum(n) AS DOUBLE) AS n FROM k GROUP BY ALL),
pop AS (
  SELECT ano AS anio, lpad(CAST(codigo AS VARCHAR), 2, '0') AS IDPROV,
    ['01.De a 0  a 14 anios', '02.De 15 a 34 anios', '03.De 35 a 54 anios', '04.De 55 a 74 anios', '05.De 75 anios y mas'][CASE WHEN o <= 3 THEN 1 WHEN o <= 7 THEN 2 WHEN o <= 11 THEN 3 WHEN o <= 15 THEN 4 ELSE 5 END] AS EDAD,
    CAST(sum(poblacion) AS DOUBLE) AS p
  FROM (SELECT *, try_cast(split_part(gredad, '.', 1) AS INTEGER) AS o FROM population_history)
  WHERE codigo <> 1 AND sexo = 'Ambos sexos' AND o BETWEEN 1 AND 17 GROUP BY ALL
),
grid AS (
  SELECT * FROM (SELECT DISTINCT lpad(CAST(codigo AS VARCHAR), 2, '0') AS IDPROV FROM population_history WHERE codigo <> 1),
    (SELECT CAST(range AS INTEGER) AS anio FROM range(2006, 2022)), (SELECT unnest(['CE', 'CV', 'INF', 'TLD', 'TUM']) AS causa),
    (SELECT unnest(['01.De a 0  a 14 anios', '02.De 15 a 34 anios', '03.De 35 a 54 anios', '04.De 55 a 74 anios', '05.De 75 anios y mas']) AS EDAD)
),
f AS (
  SELECT g.*, coalesce(d0.n, 0) AS n0, coalesce(d1.n, 0) AS n1,
    sum(p0.p) OVER w AS a0, sum(p1.p) OVER w AS a1, p0.p / sum(p0.p) OVER w AS b0, p1.p / sum(p1.p) OVER w AS b1,
    coalesce(d0.n, 0) / nullif(p0.p, 0) AS c0, coalesce(d1.n, 0) / nullif(p1.p, 0) AS c1
  FROM grid g
  LEFT JOIN d d0 ON d0.anio = 2005 AND d0.IDPROV = g.IDPROV AND d0.causa = g.causa AND d0.EDAD = g.EDAD
  LEFT JOIN d d1 ON d1.anio = g.anio AND d1.IDPROV = g.IDPROV AND d1.causa = g.causa AND d1.EDAD = g.EDAD
  LEFT JOIN pop p0 ON p0.anio = 2005 AND p0.IDPROV = g.IDPROV AND p0.EDAD = g.EDAD
  LEFT JOIN pop p1 ON p1.anio = g.anio AND p1.IDPROV = g.IDPROV AND p1.EDAD = g.EDAD
  WINDOW w AS (PARTITION BY g.anio, g.IDPROV, g.causa)
),
s AS (
  SELECT anio, IDPROV, causa, sum(n1 - n0) AS cambio, count(c0) + count(c1) = 10 AS usable,
    -- Orders: a b c, a c b, b a c, c a b, b c a, c b a.
    sum((a1 - a0) * (b0 * c0 + b0 * c0 + b1 * c0 + b0 * c1 + b1 * c1 + b1 * c1)) / 6 AS a,
    sum((b1 - b0) * (a1 * c0 + a1 * c1 + a0 * c0 + a1 * c1 + a0 * c0 + a0 * c1)) / 6 AS b,
    sum((c1 - c0) * (a1 * b1 + a1 * b0 + a1 * b1 + a0 * b0 + a0 * b1 + a0 * b0)) / 6 AS c
  FROM f GROUP BY ALL
)
SELECT anio, IDPROV, causa, CAST(cambio AS BIGINT) AS cambio, CASE WHEN usable THEN a END AS crecimiento,
       CASE WHEN usable THEN b END AS envejecimiento, CASE WHEN usable THEN c END AS riesgo
FROM s
