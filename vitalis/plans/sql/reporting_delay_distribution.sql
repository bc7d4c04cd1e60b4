-- Cases by whole weeks from the start of their epidemiological week to the report.
WITH c AS (
  SELECT *, CASE lower(trim(evento_nombre)) WHEN 'dengue' THEN 'Dengue' WHEN 'zika' THEN 'Zika'
                 WHEN 'chikungunya' THEN 'Chikungunya' END AS evento,
         make_date(anio, 1, 4) - CAST(dayofweek(make_date(anio, 1, 4)) AS INTEGER) + 7 * (sepi_min - 1) AS week_start
  FROM (SELECT DISTINCT * FROM case_reports) WHERE sepi_min IS NOT NULL
),
g AS (
  SELECT anio, evento,
         CAST(floor((epoch_us(reportado_en) - epoch_us(CAST(week_start AS TIMESTAMP))) / (7 * 86400000000.0)) AS INTEGER) AS delay_weeks,
         coalesce(sum(cantidad), 0) AS casos
  FROM c GROUP BY ALL
)
SELECT anio, evento, delay_weeks, CAST(casos AS BIGINT) AS casos,
       CASE WHEN sum(casos) OVER (PARTITION BY anio, evento) <> 0 THEN casos / sum(casos) OVER (PARTITION BY anio, evento) END AS share
FROM g
