-- Cases known so far of the last eleven weeks as of each week of 2024, scaled by how complete older weeks were at that age.
WITH c AS (
  SELECT id_prov_indec_residencia AS provincia, coalesce(cantidad, 0) AS n, reportado_en,
         CAST(make_date(anio, 1, 4) - CAST(dayofweek(make_date(anio, 1, 4)) AS INTEGER) + 7 * (sepi_min - 1) AS DATE) AS inicio
  FROM (SELECT DISTINCT * FROM case_reports)
),
known AS (
  SELECT provincia, inicio, k.range AS k, sum(CASE WHEN epoch_us(reportado_en) < epoch_us(CAST(inicio + CAST(7 * k.range AS INTEGER) AS TIMESTAMP)) THEN n ELSE 0 END) AS n
  FROM c, range(1, 13) k WHERE inicio IS NOT NULL GROUP BY ALL
),
asked AS (
  SELECT p.provincia, CAST(make_date(2024, 1, 4) - CAST(dayofweek(make_date(2024, 1, 4)) AS INTEGER) + CAST(7 * w.range AS INTEGER) AS DATE) AS fecha,
         CAST(e.range AS INTEGER) AS edad
  FROM (SELECT DISTINCT provincia FROM c) p, range(0, 52) w, range(1, 12) e
),
past AS (
  SELECT a.provincia, a.fecha, a.edad, sum(k.n) FILTER (k.k = a.edad) / nullif(sum(k.n) FILTER (k.k = 12), 0) AS completitud
  FROM asked a JOIN known k ON k.provincia = a.provincia AND k.inicio <= a.fecha - 84 AND k.k IN (a.edad, 12)
  GROUP BY ALL
)
SELECT a.provincia, a.fecha, a.edad, CAST(a.fecha - 7 * a.edad AS DATE) AS inicio, CAST(coalesce(k.n, 0) AS BIGINT) AS conocidos, p.completitud,
       coalesce(k.n, 0) / nullif(p.completitud, 0) AS estimados, CAST(coalesce(f.n, 0) AS BIGINT) AS finales
FROM asked a
LEFT JOIN past p ON p.provincia = a.provincia AND p.fecha = a.fecha AND p.edad = a.edad
LEFT JOIN known k ON k.provincia = a.provincia AND k.inicio = a.fecha - 7 * a.edad AND k.k = a.edad
LEFT JOIN known f ON f.provincia = a.provincia AND f.inicio = a.fecha - 7 * a.edad AND f.k = 12
