-- Live births per 1,000 population by year and province, 2020-2023.
WITH b AS (
  SELECT CAST(2000 + CAST(regexp_extract(archivo, '(\d\d)', 1) AS INTEGER) AS INTEGER) AS ANIO, PROVRES,
         try_cast(trim(CUENTA) AS BIGINT) AS n
  FROM (SELECT DISTINCT * FROM birth_records WHERE PROVRES IS DISTINCT FROM 'PROVRES')
  WHERE regexp_matches(coalesce(trim(CUENTA), ''), '^[0-9]+$')
),
births AS (SELECT ANIO, PROVRES, sum(n) AS nacimientos FROM b WHERE ANIO BETWEEN 2020 AND 2023 GROUP BY ALL),
cells AS (
  SELECT * FROM projection_cells WHERE sheet_index <> 0 AND "row" BETWEEN 61 AND 84 AND col BETWEEN 1 AND 24
),
datarows AS (SELECT *, try_cast(value AS DOUBLE) AS num FROM cells WHERE "row" >= 62),
accepted AS (SELECT path, sheet_index FROM datarows GROUP BY path, sheet_index HAVING count(num) = 396),
numcells AS (SELECT d.* FROM datarows d JOIN accepted USING (path, sheet_index) WHERE d.num IS NOT NULL AND d.col <> 1),
jc AS (SELECT path, sheet_index, col, dense_rank() OVER (PARTITION BY path, sheet_index ORDER BY col) - 1 AS j
       FROM (SELECT DISTINCT path, sheet_index, col FROM numcells)),
rr AS (SELECT path, sheet_index, "row", dense_rank() OVER (PARTITION BY path, sheet_index ORDER BY "row") - 1 AS r
       FROM (SELECT DISTINCT path, sheet_index, "row" FROM numcells)),
projected AS (
  SELECT 2022 + j // 3 AS ANIO, lpad(CAST(CAST(substr(sheet, 1, 2) AS INTEGER) AS VARCHAR), 2, '0') AS PROVRES,
         sum(CAST(num AS BIGINT)) AS poblacion
  FROM numcells JOIN jc USING (path, sheet_index, col) JOIN rr USING (path, sheet_index, "row")
  WHERE r = 0 AND j % 3 = 0 AND 2022 + j // 3 BETWEEN 2022 AND 2023
  GROUP BY ALL
),
estimated AS (
  SELECT ano AS ANIO, lpad(CAST(codigo AS VARCHAR), 2, '0') AS PROVRES, sum(poblacion) AS poblacion
  FROM population_history
  WHERE sexo = 'Ambos sexos' AND ano BETWEEN 2020 AND 2021 AND try_cast(split_part(gredad, '.', 1) AS INTEGER) BETWEEN 1 AND 17
  GROUP BY ALL
),
pop AS (SELECT * FROM projected UNION ALL SELECT * FROM estimated)
SELECT b.ANIO, b.PROVRES, CAST(b.nacimientos AS BIGINT) AS nacimientos, CAST(p.poblacion AS BIGINT) AS poblacion,
       CASE WHEN p.poblacion <> 0 THEN b.nacimientos * 1000.0 / p.poblacion END AS tasa
FROM births b LEFT JOIN pop p USING (ANIO, PROVRES)
