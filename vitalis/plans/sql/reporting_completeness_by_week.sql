-- Share of each week's cases reported within 1, 2, 4 and 8 weeks of the week's start.
WITH c AS (
  SELECT *, epoch_us(CAST(make_date(anio, 1, 4) - CAST(dayofweek(make_date(anio, 1, 4)) AS INTEGER) + 7 * (sepi_min - 1) AS TIMESTAMP)) AS s,
         epoch_us(reportado_en) AS t
  FROM (SELECT DISTINCT * FROM case_reports) WHERE sepi_min IS NOT NULL
),
g AS (
  SELECT anio, sepi_min, id_prov_indec_residencia, coalesce(sum(cantidad), 0) AS total,
    coalesce(sum(CASE WHEN t < s + 1 * 7 * 86400000000 THEN cantidad END), 0) AS h1,
    coalesce(sum(CASE WHEN t < s + 2 * 7 * 86400000000 THEN cantidad END), 0) AS h2,
    coalesce(sum(CASE WHEN t < s + 4 * 7 * 86400000000 THEN cantidad END), 0) AS h4,
    coalesce(sum(CASE WHEN t < s + 8 * 7 * 86400000000 THEN cantidad END), 0) AS h8
  FROM c GROUP BY ALL
)
SELECT anio, sepi_min, id_prov_indec_residencia, CAST(total AS BIGINT) AS total,
  CAST(h1 AS BIGINT) AS hasta_1, CAST(h2 AS BIGINT) AS hasta_2, CAST(h4 AS BIGINT) AS hasta_4, CAST(h8 AS BIGINT) AS hasta_8,
  CASE WHEN total <> 0 THEN h1 / total END AS completo_1, CASE WHEN total <> 0 THEN h2 / total END AS completo_2,
  CASE WHEN total <> 0 THEN h4 / total END AS completo_4, CASE WHEN total <> 0 THEN h8 / total END AS completo_8
FROM g
