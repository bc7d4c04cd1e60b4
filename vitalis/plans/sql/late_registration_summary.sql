-- Deaths of each year by release file, later releases flagged, with each file's share.
WITH g AS (
  SELECT anio, archivo, coalesce(sum(cantidad), 0) AS defunciones, count(*) AS filas
  FROM (SELECT DISTINCT * FROM deaths) GROUP BY anio, archivo
)
SELECT anio, archivo,
       archivo <> CASE WHEN anio <= 2021 THEN 'defweb_2005_2021.csv' ELSE 'defweb_' || CAST(anio AS VARCHAR) || '.csv' END AS tardio,
       CAST(defunciones AS BIGINT) AS defunciones, filas,
       CASE WHEN sum(defunciones) OVER (PARTITION BY anio) <> 0
            THEN defunciones / sum(defunciones) OVER (PARTITION BY anio) END AS proporcion
FROM g
