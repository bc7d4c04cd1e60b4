-- Children per woman, adolescent birth rate and mean age of mothers by year and province.
WITH b AS (
  SELECT CAST(2000 + CAST(regexp_extract(archivo, '(\d\d)', 1) AS INTEGER) AS INTEGER) AS ANIO, PROVRES,
    try_cast(trim(CUENTA) AS BIGINT) AS n,
    CASE WHEN IMEDAD LIKE '1%' THEN 4 ELSE try_cast(substr(IMEDAD, 1, 1) AS INTEGER) + 2 END AS id_edad
  FROM (SELECT DISTINCT * FROM birth_records WHERE PROVRES IS DISTINCT FROM 'PROVRES')
  WHERE regexp_matches(coalesce(trim(CUENTA), ''), '^[0-9]+$') AND PROVRES NOT IN ('98', '99')
),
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
women AS (
  SELECT 2022 + j // 3 AS ANIO, lpad(CAST(CAST(substr(sheet, 1, 2) AS INTEGER) AS VARCHAR), 2, '0') AS PROVRES,
         r AS id_edad, CAST(num AS BIGINT) AS w
  FROM numcells JOIN jc USING (path, sheet_index, col) JOIN rr USING (path, sheet_index, "row")
  WHERE j % 3 = 2 AND r BETWEEN 4 AND 10
  UNION ALL
  SELECT ano, lpad(CAST(codigo AS VARCHAR), 2, '0'), try_cast(split_part(gredad, '.', 1) AS INTEGER), poblacion
  FROM population_history WHERE sexo = 'Mujeres' AND ano <= 2021
),
t AS (SELECT ANIO, PROVRES, sum(n) AS nacimientos, sum(n) FILTER (WHERE id_edad BETWEEN 4 AND 10) AS known FROM b GROUP BY ALL),
rates AS (
  SELECT t.ANIO, t.PROVRES, t.nacimientos, a.id_edad,
    coalesce(x.n, 0) * (t.nacimientos / nullif(t.known, 0)) / nullif(w.w, 0) AS rate
  FROM t CROSS JOIN (SELECT range AS id_edad FROM range(4, 11)) a
  LEFT JOIN (SELECT ANIO, PROVRES, id_edad, sum(n) AS n FROM b GROUP BY ALL) x
    ON x.ANIO = t.ANIO AND x.PROVRES = t.PROVRES AND x.id_edad = a.id_edad
  LEFT JOIN (SELECT DISTINCT * FROM women) w ON w.ANIO = t.ANIO AND w.PROVRES = t.PROVRES AND w.id_edad = a.id_edad
)
SELECT ANIO, PROVRES, CAST(nacimientos AS BIGINT) AS nacimientos,
  CASE WHEN count(rate) = 7 THEN 5 * sum(rate) END AS hijos_por_mujer,
  CASE WHEN count(rate) = 7 THEN 1000 * max(rate) FILTER (WHERE id_edad = 4) END AS tasa_adolescente,
  CASE WHEN count(rate) = 7 THEN sum(rate * (5 * id_edad - 2.5)) / sum(rate) END AS edad_media
FROM rates GROUP BY ANIO, PROVRES, nacimientos
