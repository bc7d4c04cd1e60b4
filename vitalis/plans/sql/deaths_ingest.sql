-- Clean death registrations: distinct raw rows that pass every check, with normalised fields.
WITH d AS (SELECT DISTINCT * FROM deaths),
k AS (
  SELECT anio,
    CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS provincia,
    upper(trim(cie10_causa_id)) AS causa, lower(trim(sexo)) AS sexo, grupo_edad, cantidad, archivo, cargado_en
  FROM d
)
SELECT * FROM k
WHERE cantidad >= 1
  AND grupo_edad IN ('01.De a 0  a 14 anios', '02.De 15 a 34 anios', '03.De 35 a 54 anios',
                     '04.De 55 a 74 anios', '05.De 75 anios y mas', '06.Sin especificar')
  AND causa <> ''
  AND sexo IN ('masculino', 'femenino', 'desconocido', 'indeterminado')
  AND regexp_matches(provincia, '^[0-9]{2}$')
