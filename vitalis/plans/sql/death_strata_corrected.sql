-- Death strata after the latest correction of each stratum sets or removes its count.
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
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY anio, provincia, causa, sexo, grupo_edad
                                 ORDER BY corregido_en DESC, correccion_id DESC) AS rn FROM c)
  WHERE rn = 1
),
j AS (
  SELECT coalesce(s.anio, w.anio) AS anio, coalesce(s.provincia, w.provincia) AS provincia,
         coalesce(s.causa, w.causa) AS causa, coalesce(s.sexo, w.sexo) AS sexo,
         coalesce(s.grupo_edad, w.grupo_edad) AS grupo_edad,
         CASE WHEN w.accion = 'actualizar' THEN w.cantidad ELSE s.cantidad END AS cantidad,
         w.accion IS NOT NULL AS corregido, w.accion
  FROM s FULL OUTER JOIN w
    ON s.anio IS NOT DISTINCT FROM w.anio AND s.provincia IS NOT DISTINCT FROM w.provincia
   AND s.causa IS NOT DISTINCT FROM w.causa AND s.sexo IS NOT DISTINCT FROM w.sexo
   AND s.grupo_edad IS NOT DISTINCT FROM w.grupo_edad
)
SELECT anio, provincia, causa, sexo, grupo_edad, CAST(cantidad AS BIGINT) AS cantidad, corregido
FROM j WHERE accion IS DISTINCT FROM 'eliminar'
