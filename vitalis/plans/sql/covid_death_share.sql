-- Share of deaths coded U07 by year and province of residence (98, 99 kept).
WITH d AS (SELECT DISTINCT * FROM deaths),
k AS (
  SELECT anio, cantidad, substr(upper(trim(cie10_causa_id)), 1, 3) = 'U07' AS covid,
    CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS provincia
  FROM d
),
g AS (
  SELECT anio, provincia, coalesce(sum(cantidad), 0) AS defunciones,
         coalesce(sum(CASE WHEN covid THEN cantidad END), 0) AS covid
  FROM k GROUP BY anio, provincia
)
SELECT anio, provincia, CAST(defunciones AS BIGINT) AS defunciones, CAST(covid AS BIGINT) AS covid,
       CASE WHEN defunciones <> 0 THEN covid / defunciones END AS proporcion
FROM g
