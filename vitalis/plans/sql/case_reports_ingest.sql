-- Clean case reports: distinct rows passing every check, event normalised, age label trimmed.
WITH c AS (
  SELECT *, CASE lower(trim(evento_nombre)) WHEN 'dengue' THEN 'Dengue' WHEN 'zika' THEN 'Zika'
                 WHEN 'chikungunya' THEN 'Chikungunya' END AS evento
  FROM (SELECT DISTINCT * FROM case_reports)
)
SELECT id_prov_indec_residencia, id_depto_indec_residencia, anio, sepi_min, id_grupo_etario, trim(grupo_etario) AS grupo_etario,
       evento, cantidad, archivo, reportado_en
FROM c
WHERE evento IS NOT NULL AND cantidad >= 1 AND sepi_min BETWEEN 1 AND 53
  AND regexp_matches(id_depto_indec_residencia, '^[0-9]{3}$') AND id_grupo_etario IS NOT NULL
