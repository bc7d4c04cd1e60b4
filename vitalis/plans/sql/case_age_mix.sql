-- Share of cases in each surveillance band by year, province and event.
WITH c AS (
  SELECT *, CASE lower(trim(evento_nombre)) WHEN 'dengue' THEN 'Dengue' WHEN 'zika' THEN 'Zika'
                 WHEN 'chikungunya' THEN 'Chikungunya' END AS evento
  FROM (SELECT DISTINCT * FROM case_reports)
),
g AS (
  SELECT anio, id_prov_indec_residencia, evento,
    CASE WHEN id_grupo_etario BETWEEN 1 AND 4 THEN '1.0-4' WHEN id_grupo_etario = 5 THEN '2.5-9'
         WHEN id_grupo_etario = 6 THEN '3.10-14' WHEN id_grupo_etario = 7 THEN '4.15-19'
         WHEN id_grupo_etario = 8 THEN '5.20-24' WHEN id_grupo_etario = 9 THEN '6.25-34'
         WHEN id_grupo_etario = 10 THEN '7.35-44' WHEN id_grupo_etario = 11 THEN '8.45-64'
         WHEN id_grupo_etario = 12 THEN '9.+ de 65' ELSE 'Sin dato' END AS gredad,
    coalesce(sum(cantidad), 0) AS casos
  FROM c GROUP BY ALL
)
SELECT anio, id_prov_indec_residencia, evento, gredad, CAST(casos AS BIGINT) AS casos,
  CASE WHEN sum(casos) OVER (PARTITION BY anio, id_prov_indec_residencia, evento) <> 0
       THEN casos / sum(casos) OVER (PARTITION BY anio, id_prov_indec_residencia, evento) END AS proporcion
FROM g
