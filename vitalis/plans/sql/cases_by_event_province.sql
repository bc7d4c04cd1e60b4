-- Yearly cases by event and province with reporting departments and active weeks.
WITH c AS (
  SELECT *, CASE lower(trim(evento_nombre)) WHEN 'dengue' THEN 'Dengue' WHEN 'zika' THEN 'Zika'
                 WHEN 'chikungunya' THEN 'Chikungunya' END AS evento
  FROM (SELECT DISTINCT * FROM case_reports)
)
SELECT anio, evento, id_prov_indec_residencia, CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS casos,
       count(DISTINCT id_depto_indec_residencia) AS departamentos,
       count(DISTINCT CASE WHEN cantidad >= 1 THEN sepi_min END) AS semanas
FROM c GROUP BY anio, evento, id_prov_indec_residencia
