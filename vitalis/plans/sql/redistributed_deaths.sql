-- Deaths per cell; those of unknown sex, unknown age or ill-defined cause are shared over the cells that agree with them.
WITH k AS (
  SELECT anio, coalesce(cantidad, 0) AS n, CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS IDPROV,
    CASE lower(trim(sexo)) WHEN 'masculino' THEN 'Varones' WHEN 'femenino' THEN 'Mujeres' END AS s,
    CASE WHEN list_contains(['01.De a 0  a 14 anios', '02.De 15 a 34 anios', '03.De 35 a 54 anios', '04.De 55 a 74 anios', '05.De 75 anios y mas'], grupo_edad) THEN grupo_edad END AS e,
    CASE WHEN c <> '' AND c <> 'I46' AND NOT (c >= 'R00' AND c <= 'R99') THEN CASE WHEN c >= 'I00' AND c <= 'I99' AND c <> 'I46' THEN 'CV'
         WHEN c >= 'C00' AND c <= 'D48' THEN 'TUM'
         WHEN (c >= 'A00' AND c <= 'B99') OR (c >= 'J00' AND c <= 'J22') OR (c >= 'G00' AND c <= 'G03') THEN 'INF'
         WHEN (c >= 'V01' AND c <= 'V99') OR (c >= 'W00' AND c <= 'Y98') THEN 'CE'
         ELSE 'TLD' END END AS g
  FROM (SELECT *, substr(upper(trim(cie10_causa_id)), 1, 3) AS c FROM (SELECT DISTINCT * FROM deaths))
),
r AS (SELECT anio, IDPROV, s, e, g, sum(n) AS n FROM k WHERE IDPROV NOT IN ('98', '99') GROUP BY ALL),
cells AS (
  SELECT * FROM (SELECT unnest(['Varones', 'Mujeres']) AS SEXO), (SELECT unnest(['01.De a 0  a 14 anios', '02.De 15 a 34 anios', '03.De 35 a 54 anios', '04.De 55 a 74 anios', '05.De 75 anios y mas']) AS EDAD),
                (SELECT unnest(['CE', 'CV', 'INF', 'TLD', 'TUM']) AS causa)
),
full_grid AS (
  SELECT p.anio, p.IDPROV, c.*, coalesce(r.n, 0) AS reg
  FROM (SELECT DISTINCT anio, IDPROV FROM r) p CROSS JOIN cells c
  LEFT JOIN r ON r.anio = p.anio AND r.IDPROV = p.IDPROV AND r.s = c.SEXO AND r.e = c.EDAD AND r.g = c.causa
),
with_nation AS (SELECT *, sum(reg) OVER (PARTITION BY anio, SEXO, EDAD, causa) AS pais FROM full_grid),
parts AS (
  SELECT f.*, r.n, r.s, r.e, r.g,
    sum(reg) OVER w AS here, sum(pais) OVER w AS everywhere, count(*) OVER w AS cells
  FROM r JOIN with_nation f ON f.anio = r.anio AND f.IDPROV = r.IDPROV AND coalesce(r.s, f.SEXO) = f.SEXO
    AND coalesce(r.e, f.EDAD) = f.EDAD AND coalesce(r.g, f.causa) = f.causa
  WHERE r.s IS NULL OR r.e IS NULL OR r.g IS NULL
  WINDOW w AS (PARTITION BY r.anio, r.IDPROV, r.s, r.e, r.g)
),
shared AS (
  SELECT anio, IDPROV, SEXO, EDAD, causa,
    sum(n * CASE WHEN here <> 0 THEN reg / here WHEN everywhere <> 0 THEN pais / everywhere ELSE 1.0 / cells END) AS x
  FROM parts GROUP BY ALL
)
SELECT f.anio, f.IDPROV, f.SEXO, f.EDAD, f.causa, CAST(f.reg AS BIGINT) AS registradas,
       CAST(coalesce(x, 0) AS DOUBLE) AS repartidas, CAST(f.reg + coalesce(x, 0) AS DOUBLE) AS total
FROM full_grid f LEFT JOIN shared USING (anio, IDPROV, SEXO, EDAD, causa)
