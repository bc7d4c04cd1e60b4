-- Province-30 case rows the panel grid leaves out, by year and first failing test.
WITH c AS (SELECT DISTINCT * FROM case_reports WHERE id_prov_indec_residencia = 30),
r AS (
  SELECT anio, cantidad,
    CASE WHEN sepi_min IS NULL OR sepi_min NOT BETWEEN 1 AND 52 THEN 'semana'
         WHEN id_grupo_etario IS NULL OR id_grupo_etario NOT BETWEEN 1 AND 12 THEN 'edad'
         WHEN id_depto_indec_residencia IS NULL OR id_depto_indec_residencia NOT IN
              ('008','015','021','028','035','042','049','056','063','070','077','084','088','091','098','105','113') THEN 'depto'
    END AS reason
  FROM c
)
SELECT anio, reason, count(*) AS filas, CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS casos
FROM r WHERE reason IS NOT NULL GROUP BY anio, reason
