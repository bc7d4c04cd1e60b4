-- Rate per 100,000 for every stratum and cause group of the 2022 mortality table.
WITH t AS (
WITH d AS (SELECT DISTINCT * FROM deaths WHERE anio = 2022),
k AS (
  SELECT
    CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS IDPROV,
    grupo_edad AS EDAD,
    CASE lower(trim(sexo)) WHEN 'masculino' THEN 'Varones' WHEN 'femenino' THEN 'Mujeres'
         WHEN 'desconocido' THEN 'desconocido' WHEN 'indeterminado' THEN 'indeterminado' END AS SEXO,
    CASE WHEN c >= 'I00' AND c <= 'I99' AND c <> 'I46' THEN 'CV'
         WHEN c >= 'C00' AND c <= 'D48' THEN 'TUM'
         WHEN (c >= 'A00' AND c <= 'B99') OR (c >= 'J00' AND c <= 'J22') OR (c >= 'G00' AND c <= 'G03') THEN 'INF'
         WHEN (c >= 'V01' AND c <= 'V99') OR (c >= 'W00' AND c <= 'Y98') THEN 'CE'
         ELSE 'TLD' END AS grupo,
    cantidad
  FROM (SELECT *, substr(upper(trim(cie10_causa_id)), 1, 3) AS c FROM d)
),
base AS (
  SELECT IDPROV, EDAD, SEXO, grupo,
         CASE WHEN count(cantidad) = count(*) THEN sum(cantidad) END AS defunciones
  FROM k GROUP BY IDPROV, EDAD, SEXO, grupo
),
s1 AS (
  SELECT * FROM base
  UNION ALL
  SELECT IDPROV, EDAD, 'Ambos sexos', grupo,
         CASE WHEN count(defunciones) = count(*) THEN sum(defunciones) END
  FROM base GROUP BY IDPROV, EDAD, grupo
),
s2 AS (
  SELECT * FROM s1
  UNION ALL
  SELECT IDPROV, '07.TODAS LAS EDADES', SEXO, grupo,
         CASE WHEN count(defunciones) = count(*) THEN sum(defunciones) END
  FROM s1 GROUP BY IDPROV, SEXO, grupo
),
strata AS (
SELECT IDPROV, EDAD, SEXO, grupo, CAST(defunciones AS BIGINT) AS defunciones
FROM s2
WHERE (EDAD IS NULL OR EDAD <> '06.Sin especificar')
  AND (SEXO IS NULL OR SEXO NOT IN ('desconocido', 'indeterminado'))
  AND IDPROV NOT IN ('98', '99')
),
cells AS (
  SELECT * FROM projection_cells
  WHERE sheet_index <> 0 AND "row" BETWEEN 61 AND 84 AND col BETWEEN 1 AND 24
),
datarows AS (SELECT *, try_cast(value AS DOUBLE) AS num FROM cells WHERE "row" >= 62),
accepted AS (SELECT path, sheet_index FROM datarows GROUP BY path, sheet_index HAVING count(num) = 396),
numcells AS (
  SELECT d.* FROM datarows d JOIN accepted USING (path, sheet_index)
  WHERE d.num IS NOT NULL AND d.col <> 1
),
jc AS (
  SELECT path, sheet_index, col, dense_rank() OVER (PARTITION BY path, sheet_index ORDER BY col) - 1 AS j
  FROM (SELECT DISTINCT path, sheet_index, col FROM numcells)
),
rr AS (
  SELECT path, sheet_index, "row", dense_rank() OVER (PARTITION BY path, sheet_index ORDER BY "row") - 1 AS r
  FROM (SELECT DISTINCT path, sheet_index, "row" FROM numcells)
),
labels AS (SELECT path, sheet_index, "row", trim(value) AS age_label FROM datarows WHERE col = 1),
proj AS (
SELECT CAST(substr(sheet, 1, 2) AS INTEGER) AS codigo,
       substr(sheet, 4) AS localidad,
       CAST(2022 + j // 3 AS INTEGER) AS anio,
       (['Ambos sexos', 'Varones', 'Mujeres'])[j % 3 + 1] AS sexo,
       CAST(CASE WHEN r = 0 THEN 22 ELSE r END AS INTEGER) AS id_edad,
       age_label,
       CAST(CASE WHEN r = 0 THEN 22 ELSE r END AS VARCHAR) || '.' || age_label AS gredad,
       CAST(num AS BIGINT) AS value
FROM numcells
JOIN jc USING (path, sheet_index, col)
JOIN rr USING (path, sheet_index, "row")
LEFT JOIN labels USING (path, sheet_index, "row")
),
wide AS (
  SELECT IDPROV, EDAD, SEXO, 1 AS present,
    CASE WHEN count(*) FILTER (WHERE grupo = 'CE') = 0 THEN 0 ELSE max(defunciones) FILTER (WHERE grupo = 'CE') END AS CE,
    CASE WHEN count(*) FILTER (WHERE grupo = 'CV') = 0 THEN 0 ELSE max(defunciones) FILTER (WHERE grupo = 'CV') END AS CV,
    CASE WHEN count(*) FILTER (WHERE grupo = 'INF') = 0 THEN 0 ELSE max(defunciones) FILTER (WHERE grupo = 'INF') END AS INF,
    CASE WHEN count(*) FILTER (WHERE grupo = 'TLD') = 0 THEN 0 ELSE max(defunciones) FILTER (WHERE grupo = 'TLD') END AS TLD,
    CASE WHEN count(*) FILTER (WHERE grupo = 'TUM') = 0 THEN 0 ELSE max(defunciones) FILTER (WHERE grupo = 'TUM') END AS TUM
  FROM strata GROUP BY IDPROV, EDAD, SEXO
),
grid AS (
  SELECT p.IDPROV, e.EDAD, s.SEXO
  FROM (SELECT DISTINCT IDPROV FROM strata) p, (SELECT DISTINCT EDAD FROM strata) e, (SELECT DISTINCT SEXO FROM strata) s
),
pop AS (
  SELECT lpad(CAST(codigo AS VARCHAR), 2, '0') AS IDPROV,
    CASE WHEN id_edad = 22 THEN '07.TODAS LAS EDADES' WHEN id_edad BETWEEN 1 AND 3 THEN '01.De a 0  a 14 anios'
         WHEN id_edad BETWEEN 4 AND 7 THEN '02.De 15 a 34 anios' WHEN id_edad BETWEEN 8 AND 11 THEN '03.De 35 a 54 anios'
         WHEN id_edad BETWEEN 12 AND 15 THEN '04.De 55 a 74 anios' WHEN id_edad BETWEEN 16 AND 21 THEN '05.De 75 anios y mas' END AS EDAD,
    sexo AS SEXO, sum(value) AS POBLACION
  FROM proj WHERE anio = 2022 AND codigo <> 1 GROUP BY ALL
),
names AS (SELECT lpad(CAST(codigo AS VARCHAR), 2, '0') AS IDPROV, min(localidad) AS NOMPROV FROM proj WHERE codigo <> 1 GROUP BY 1)
SELECT g.IDPROV, n.NOMPROV, g.EDAD, g.SEXO, CAST(p.POBLACION AS BIGINT) AS POBLACION,
  CAST(CASE WHEN w.present IS NULL THEN 0 ELSE w.CE END AS BIGINT) AS CE,
  CAST(CASE WHEN w.present IS NULL THEN 0 ELSE w.CV END AS BIGINT) AS CV,
  CAST(CASE WHEN w.present IS NULL THEN 0 ELSE w.INF END AS BIGINT) AS INF,
  CAST(CASE WHEN w.present IS NULL THEN 0 ELSE w.TLD END AS BIGINT) AS TLD,
  CAST(CASE WHEN w.present IS NULL THEN 0 ELSE w.TUM END AS BIGINT) AS TUM
FROM grid g
LEFT JOIN wide w ON w.IDPROV IS NOT DISTINCT FROM g.IDPROV AND w.EDAD IS NOT DISTINCT FROM g.EDAD AND w.SEXO IS NOT DISTINCT FROM g.SEXO
LEFT JOIN pop p ON p.IDPROV = g.IDPROV AND p.EDAD = g.EDAD AND p.SEXO = g.SEXO
LEFT JOIN names n ON n.IDPROV = g.IDPROV
),
l AS (
  SELECT IDPROV, EDAD, SEXO, POBLACION, 'CE' AS causa, CE AS defunciones FROM t
  UNION ALL SELECT IDPROV, EDAD, SEXO, POBLACION, 'CV' AS causa, CV AS defunciones FROM t
  UNION ALL SELECT IDPROV, EDAD, SEXO, POBLACION, 'INF' AS causa, INF AS defunciones FROM t
  UNION ALL SELECT IDPROV, EDAD, SEXO, POBLACION, 'TLD' AS causa, TLD AS defunciones FROM t
  UNION ALL SELECT IDPROV, EDAD, SEXO, POBLACION, 'TUM' AS causa, TUM AS defunciones FROM t
)
SELECT IDPROV, EDAD, SEXO, causa, defunciones, POBLACION,
       CASE WHEN POBLACION <> 0 THEN defunciones * 100000.0 / POBLACION END AS tasa
FROM l
