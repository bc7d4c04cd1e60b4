-- Share of each five-year age group in the projected population of each area, year and sex.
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
g AS (
  SELECT codigo, anio, sexo, max(value) FILTER (WHERE id_edad = 22) AS total,
         sum(value) FILTER (WHERE id_edad BETWEEN 1 AND 21) AS partes
  FROM proj GROUP BY ALL
)
SELECT p.codigo, p.anio, p.sexo, p.id_edad, p.value,
       CASE WHEN g.total <> 0 THEN p.value / g.total END AS proporcion, CAST(g.partes AS BIGINT) AS suma_partes
FROM proj p JOIN g USING (codigo, anio, sexo) WHERE p.id_edad BETWEEN 1 AND 21
