-- Every manual correction: superseded when a later one (ties to the larger id) wins its stratum,
-- else new when the stratum has no deaths, else applied; with the counts before and after.
WITH s AS (
  SELECT anio,
    CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS provincia,
    upper(trim(cie10_causa_id)) AS causa, lower(trim(sexo)) AS sexo, grupo_edad, coalesce(sum(cantidad), 0) AS cantidad
  FROM (SELECT DISTINCT * FROM deaths) GROUP BY ALL
),
c AS (
  SELECT correccion_id, accion, cantidad, corregido_en, anio,
    CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS provincia,
    upper(trim(cie10_causa_id)) AS causa, lower(trim(sexo)) AS sexo, grupo_edad
  FROM death_corrections
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY anio, provincia, causa, sexo, grupo_edad
                               ORDER BY corregido_en DESC, correccion_id DESC) = 1 AS wins
  FROM c
),
w AS (SELECT anio, provincia, causa, sexo, grupo_edad, accion AS win_accion, cantidad AS win_n FROM r WHERE wins)
SELECT r.correccion_id, r.accion,
  CASE WHEN NOT r.wins THEN 'superseded' WHEN s.anio IS NOT NULL THEN 'applied' ELSE 'new' END AS estado,
  CAST(s.cantidad AS BIGINT) AS antes,
  CASE WHEN w.win_accion = 'actualizar' THEN w.win_n END AS despues
FROM r
JOIN w ON w.anio IS NOT DISTINCT FROM r.anio AND w.provincia IS NOT DISTINCT FROM r.provincia
      AND w.causa IS NOT DISTINCT FROM r.causa AND w.sexo IS NOT DISTINCT FROM r.sexo
      AND w.grupo_edad IS NOT DISTINCT FROM r.grupo_edad
LEFT JOIN s ON s.anio IS NOT DISTINCT FROM r.anio AND s.provincia IS NOT DISTINCT FROM r.provincia
      AND s.causa IS NOT DISTINCT FROM r.causa AND s.sexo IS NOT DISTINCT FROM r.sexo
      AND s.grupo_edad IS NOT DISTINCT FROM r.grupo_edad
