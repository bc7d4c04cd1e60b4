-- Runs of weeks whose cases exceed the mean of the weeks nine to three before by more than three standard deviations.
WITH c AS (SELECT DISTINCT * FROM case_reports),
grid AS (
  SELECT y.anio, d.provincia, CAST(w.range AS INTEGER) AS semana, d.deptos
  FROM (SELECT DISTINCT anio FROM c) y,
       (SELECT DISTINCT id_prov_indec_residencia AS provincia, id_depto_indec_residencia AS deptos FROM c
        WHERE id_depto_indec_residencia IS NOT NULL) d,
       range(1, 53) w
),
weekly AS (
  SELECT g.anio, g.provincia, g.semana, g.deptos, coalesce(sum(c.cantidad), 0) AS casos
  FROM grid g LEFT JOIN c ON c.anio = g.anio AND c.id_prov_indec_residencia = g.provincia AND c.sepi_min = g.semana
    AND c.id_depto_indec_residencia = g.deptos AND c.id_grupo_etario BETWEEN 1 AND 12
  GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY provincia, deptos ORDER BY anio, semana) AS t FROM weekly),
alarms AS (
  SELECT a.provincia, a.deptos, a.t, any_value(a.anio) AS anio, any_value(a.semana) AS semana, any_value(a.casos) AS casos
  FROM numbered a JOIN numbered b ON b.provincia = a.provincia AND b.deptos = a.deptos AND b.t BETWEEN a.t - 9 AND a.t - 3
  WHERE a.t > 9
  GROUP BY a.provincia, a.deptos, a.t
  HAVING 7 * any_value(a.casos) > sum(b.casos)
    AND 6 * (7 * any_value(a.casos) - sum(b.casos)) ** 2 > 63 * (7 * sum(b.casos * b.casos) - sum(b.casos) ** 2)
),
runs AS (SELECT *, t - row_number() OVER (PARTITION BY provincia, deptos ORDER BY t) AS run FROM alarms)
SELECT provincia, deptos, arg_min(anio, t) AS anio_inicio, arg_min(semana, t) AS semana_inicio, arg_max(anio, t) AS anio_fin,
       arg_max(semana, t) AS semana_fin, CAST(count(*) AS INTEGER) AS semanas, CAST(sum(casos) AS BIGINT) AS casos,
       CAST(max(casos) AS BIGINT) AS pico, arg_min(anio, -casos * 100000 + t) AS anio_pico, arg_min(semana, -casos * 100000 + t) AS semana_pico
FROM runs GROUP BY provincia, deptos, run
