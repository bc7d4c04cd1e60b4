-- Years of potential life lost per band at limits 85 and 70 for two causes of 2021;
-- bands starting at or above the limit merge into one open band with midpoint = limit.
WITH rows AS (
  SELECT regexp_replace(grupo_de_causas_de_muerte, '^\s+|\s+$', '', 'g') AS cause, *
  FROM cause_crosstab WHERE anio = 2021
),
sel AS (SELECT * FROM rows WHERE cause IN ('Enfermedad por Covid-19', '17. Causas externas')),
long AS (
  SELECT cause, ordinal, sum(coalesce(d, 0)) AS d FROM (
    SELECT cause, unnest([menor_1, de_1_a_4, de_5_a_9, de_10_a_14, de_15_a_19, de_20_a_24, de_25_a_29,
                          de_30_a_34, de_35_a_39, de_40_a_44, de_45_a_49, de_50_a_54, de_55_a_59, de_60_a_64,
                          de_65_a_69, de_70_a_74, de_75_a_79, de_80_a_84, de_85_y_mas]) AS d,
           unnest(range(1, 20)) AS ordinal
    FROM sel) GROUP BY cause, ordinal
),
b AS (SELECT * FROM age_band_population WHERE anio = 2021),
lim AS (SELECT unnest([85, 70]) AS age_limit),
j AS (
  SELECT lim.age_limit, l.cause, l.ordinal, b.edad_desde, b.punto_medio, l.d, b.poblacion,
         b.edad_desde >= lim.age_limit AS merged
  FROM long l JOIN b USING (ordinal), lim
)
SELECT CAST(age_limit AS INTEGER) AS age_limit, cause, CAST(min(ordinal) AS INTEGER) AS ordinal, min(edad_desde) AS edad_desde,
       CASE WHEN merged THEN CAST(age_limit AS DOUBLE) ELSE max(punto_medio) END AS punto_medio,
       CAST(sum(d) AS BIGINT) AS defunciones, CAST(sum(poblacion) AS BIGINT) AS poblacion,
       sum(d) * (age_limit - CASE WHEN merged THEN CAST(age_limit AS DOUBLE) ELSE max(punto_medio) END) AS apvp
FROM j
GROUP BY age_limit, cause, merged, CASE WHEN merged THEN -1 ELSE ordinal END
