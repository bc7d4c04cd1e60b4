-- Provincial populations of 2022 under the vital and the top-coded age schemes.
WITH proj AS (
WITH cells AS (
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
labels AS (SELECT path, sheet_index, "row", trim(value) AS age_label FROM datarows WHERE col = 1)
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
p AS (
  SELECT anio, lpad(CAST(codigo AS VARCHAR), 2, '0') AS codigo, localidad, sexo, value, id_edad, gredad
  FROM proj WHERE codigo <> 1 AND anio = 2022
),
l AS (
  SELECT 'vitales' AS scheme, anio, codigo, localidad, sexo, value,
    CASE WHEN id_edad = 22 THEN '06.TODAS LAS EDADES' WHEN id_edad BETWEEN 1 AND 3 THEN '01.De a 0  a 14 anios'
         WHEN id_edad BETWEEN 4 AND 7 THEN '02.De 15 a 34 anios' WHEN id_edad BETWEEN 8 AND 11 THEN '03.De 35 a 54 anios'
         WHEN id_edad BETWEEN 12 AND 15 THEN '04.De 55 a 74 anios' WHEN id_edad BETWEEN 16 AND 21 THEN '05.De 75 anios y mas' END AS edad
  FROM p
  UNION ALL
  SELECT 'epidemio', anio, codigo, localidad, sexo, value,
    CASE WHEN id_edad = 22 THEN '15.TODAS LAS EDADES' WHEN id_edad BETWEEN 14 AND 21 THEN '14.De 65 anios y mas' ELSE gredad END
  FROM p
)
SELECT scheme, anio, codigo, localidad, edad, sexo, CAST(sum(value) AS BIGINT) AS poblacion FROM l GROUP BY ALL
