-- Crude rate per 100,000 of each top-level cause row of each year's cross-tab.
WITH pop AS (SELECT anio, sum(poblacion) AS p FROM age_band_population GROUP BY anio)
SELECT t.anio, t.fila, t.grupo_de_causas_de_muerte AS Grupo_Causa_Def, t.total AS TOTAL,
       CASE WHEN p.p <> 0 THEN round_even(t.total * 1000000.0 / p.p, 0) / 10 END AS Tasa
FROM cause_crosstab t LEFT JOIN pop p USING (anio)
WHERE NOT starts_with(t.grupo_de_causas_de_muerte, ' ') AND t.total IS NOT NULL
