-- Rows per distinct value of every column of the raw death, case and birth tables (nulls included).
WITH types(tabla, columna, tipo) AS (VALUES
  ('deaths', 'anio', 'int'), ('deaths', 'jurisdiccion_de_residencia_id', 'string'),
  ('deaths', 'jurisdicion_residencia_nombre', 'string'), ('deaths', 'cie10_causa_id', 'string'),
  ('deaths', 'sexo', 'string'), ('deaths', 'grupo_edad', 'string'), ('deaths', 'cantidad', 'bigint'),
  ('deaths', 'archivo', 'string'), ('deaths', 'cargado_en', 'timestamp'),
  ('case_reports', 'id_prov_indec_residencia', 'int'), ('case_reports', 'id_depto_indec_residencia', 'string'),
  ('case_reports', 'anio', 'int'), ('case_reports', 'sepi_min', 'int'), ('case_reports', 'id_grupo_etario', 'int'),
  ('case_reports', 'grupo_etario', 'string'), ('case_reports', 'evento_nombre', 'string'),
  ('case_reports', 'cantidad', 'bigint'), ('case_reports', 'archivo', 'string'), ('case_reports', 'reportado_en', 'timestamp'),
  ('birth_records', 'PROVRES', 'string'), ('birth_records', 'TIPPARTO', 'string'), ('birth_records', 'SEXO', 'string'),
  ('birth_records', 'IMEDAD', 'string'), ('birth_records', 'ITIEMGEST', 'string'), ('birth_records', 'IMINSTRUC', 'string'),
  ('birth_records', 'IPESONAC', 'string'), ('birth_records', 'CUENTA', 'string'), ('birth_records', 'archivo', 'string')
),
d AS (
  SELECT CAST(anio AS VARCHAR) AS anio, jurisdiccion_de_residencia_id, jurisdicion_residencia_nombre, cie10_causa_id, sexo,
         grupo_edad, CAST(cantidad AS VARCHAR) AS cantidad, archivo,
         strftime(cargado_en AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS cargado_en
  FROM deaths
),
c AS (
  SELECT CAST(id_prov_indec_residencia AS VARCHAR) AS id_prov_indec_residencia, id_depto_indec_residencia,
         CAST(anio AS VARCHAR) AS anio, CAST(sepi_min AS VARCHAR) AS sepi_min, CAST(id_grupo_etario AS VARCHAR) AS id_grupo_etario,
         grupo_etario, evento_nombre, CAST(cantidad AS VARCHAR) AS cantidad, archivo,
         strftime(reportado_en AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS reportado_en
  FROM case_reports
),
l AS (
  SELECT 'deaths' AS tabla, columna, valor FROM d UNPIVOT INCLUDE NULLS (valor FOR columna IN (COLUMNS(*)))
  UNION ALL
  SELECT 'case_reports', columna, valor FROM c UNPIVOT INCLUDE NULLS (valor FOR columna IN (COLUMNS(*)))
  UNION ALL
  SELECT 'birth_records', columna, valor FROM birth_records UNPIVOT INCLUDE NULLS (valor FOR columna IN (COLUMNS(*)))
)
SELECT l.tabla, l.columna, t.tipo, l.valor, count(*) AS filas
FROM l JOIN types t USING (tabla, columna)
GROUP BY l.tabla, l.columna, t.tipo, l.valor
