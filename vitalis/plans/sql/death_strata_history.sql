-- Every count of each death stratum with its period: the state at each instant is worked out anew from all that came up to it.
WITH d AS (
  SELECT anio,
    CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS provincia,
    upper(trim(cie10_causa_id)) AS causa, lower(trim(sexo)) AS sexo, grupo_edad, cargado_en AS t, coalesce(cantidad, 0) AS n
  FROM (SELECT DISTINCT * FROM deaths)
),
c AS (
  SELECT anio,
    CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS provincia,
    upper(trim(cie10_causa_id)) AS causa, lower(trim(sexo)) AS sexo, grupo_edad, corregido_en AS t, correccion_id, accion, cantidad
  FROM death_corrections
),
instants AS (
  SELECT *, concat_ws('|', anio, coalesce(provincia, '-'), coalesce(causa, '-'), coalesce(sexo, '-'), coalesce(grupo_edad, '-')) AS k
  FROM (SELECT anio, provincia, causa, sexo, grupo_edad, t FROM d UNION SELECT anio, provincia, causa, sexo, grupo_edad, t FROM c)
),
dk AS (SELECT t, n, concat_ws('|', anio, coalesce(provincia, '-'), coalesce(causa, '-'), coalesce(sexo, '-'), coalesce(grupo_edad, '-')) AS k FROM d),
ck AS (SELECT *, concat_ws('|', anio, coalesce(provincia, '-'), coalesce(causa, '-'), coalesce(sexo, '-'), coalesce(grupo_edad, '-')) AS k FROM c),
loaded AS (SELECT i.k, i.t, sum(dk.n) AS n FROM instants i JOIN dk ON dk.k = i.k AND dk.t <= i.t GROUP BY ALL),
fixed AS (
  SELECT i.k, i.t, ck.accion, ck.cantidad FROM instants i JOIN ck ON ck.k = i.k AND ck.t <= i.t
  QUALIFY row_number() OVER (PARTITION BY i.k, i.t ORDER BY ck.t DESC, ck.correccion_id DESC) = 1
),
states AS (
  SELECT i.*, CASE f.accion WHEN 'eliminar' THEN 'removed' WHEN 'actualizar' THEN coalesce(CAST(f.cantidad AS VARCHAR), 'unknown')
                            ELSE CAST(l.n AS VARCHAR) END AS state
  FROM instants i LEFT JOIN loaded l ON l.k = i.k AND l.t = i.t LEFT JOIN fixed f ON f.k = i.k AND f.t = i.t
),
changes AS (
  SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY k ORDER BY t)
),
periods AS (SELECT *, lead(t) OVER (PARTITION BY k ORDER BY t) AS hasta FROM changes)
SELECT anio, provincia, causa, sexo, grupo_edad, try_cast(state AS BIGINT) AS cantidad, t AS desde, hasta
FROM periods WHERE state <> 'removed'
