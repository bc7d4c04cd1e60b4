-- Yearly cumulative incidence per 100,000 of each listed department of province 30.
WITH panel AS (
WITH c AS (SELECT DISTINCT * FROM case_reports WHERE id_prov_indec_residencia = 30),
deps AS (SELECT unnest(['008','015','021','028','035','042','049','056','063','070','077','084','088','091','098','105','113']) AS deptos),
bands AS (SELECT unnest(['1.0-4','2.5-9','3.10-14','4.15-19','5.20-24','6.25-34','7.35-44','8.45-64','9.+ de 65']) AS gredad),
grid AS (
  SELECT y.anio, w.semana, b.gredad, d.deptos
  FROM (SELECT DISTINCT anio FROM c) y, (SELECT range AS semana FROM range(1, 53)) w, bands b, deps d
),
agg AS (
  SELECT anio, sepi_min AS semana,
         CASE WHEN id_grupo_etario <= 4 THEN '1.0-4' WHEN id_grupo_etario = 5 THEN '2.5-9'
              WHEN id_grupo_etario = 6 THEN '3.10-14' WHEN id_grupo_etario = 7 THEN '4.15-19'
              WHEN id_grupo_etario = 8 THEN '5.20-24' WHEN id_grupo_etario = 9 THEN '6.25-34'
              WHEN id_grupo_etario = 10 THEN '7.35-44' WHEN id_grupo_etario = 11 THEN '8.45-64'
              ELSE '9.+ de 65' END AS gredad,
         id_depto_indec_residencia AS deptos, sum(coalesce(cantidad, 0)) AS cantidad
  FROM c
  WHERE sepi_min BETWEEN 1 AND 52 AND id_grupo_etario BETWEEN 1 AND 12
    AND id_depto_indec_residencia IN (SELECT deptos FROM deps)
  GROUP BY ALL
),
pop AS (
  SELECT ANO, LINK,
         CASE WHEN o = 1 THEN '1.0-4' WHEN o = 2 THEN '2.5-9' WHEN o = 3 THEN '3.10-14' WHEN o = 4 THEN '4.15-19'
              WHEN o = 5 THEN '5.20-24' WHEN o BETWEEN 6 AND 7 THEN '6.25-34' WHEN o BETWEEN 8 AND 9 THEN '7.35-44'
              WHEN o BETWEEN 10 AND 13 THEN '8.45-64' ELSE '9.+ de 65' END AS gredad,
         sum(try_cast(replace(VALOR, ',', '.') AS DECIMAL(18, 4))) AS POBLACION
  FROM (SELECT *, try_cast(split_part(GRUPEDAD, '.', 1) AS INTEGER) AS o FROM population_departments)
  WHERE SEXO = 'Ambos Sexos' AND o BETWEEN 1 AND 17
  GROUP BY ALL
)
SELECT g.anio, CAST(g.semana AS INTEGER) AS semana, g.gredad, 'Dengue' AS evento, g.deptos,
       CAST(coalesce(a.cantidad, 0) AS BIGINT) AS cantidad, '30' || g.deptos AS LINK,
       CAST(p.POBLACION AS DECIMAL(18, 4)) AS POBLACION
FROM grid g
LEFT JOIN agg a ON a.anio = g.anio AND a.semana = g.semana AND a.gredad = g.gredad AND a.deptos = g.deptos
LEFT JOIN pop p ON p.ANO = g.anio AND p.LINK = '30' || g.deptos AND p.gredad = g.gredad
)
SELECT anio, LINK, CAST(sum(cantidad) AS BIGINT) AS casos,
       CAST(CASE WHEN count(*) FILTER (WHERE semana = 1) = count(POBLACION) FILTER (WHERE semana = 1)
            THEN sum(POBLACION) FILTER (WHERE semana = 1) END AS DECIMAL(18, 4)) AS poblacion,
       CASE WHEN count(*) FILTER (WHERE semana = 1) = count(POBLACION) FILTER (WHERE semana = 1)
             AND sum(POBLACION) FILTER (WHERE semana = 1) <> 0
            THEN sum(cantidad) * 100000.0 / CAST(sum(POBLACION) FILTER (WHERE semana = 1) AS DOUBLE) END AS incidencia
FROM panel GROUP BY anio, LINK
