-- Each year's cross-tab turned around: one row per age band, one column per top-level cause.
WITH lines AS (
  SELECT * FROM cause_crosstab
  QUALIFY row_number() OVER (PARTITION BY anio, fila ORDER BY fila) = 1
),
top AS (
  SELECT anio, regexp_replace(grupo_de_causas_de_muerte, '^\s+|\s+$', '', 'g') AS causa, *
  FROM lines
  WHERE NOT starts_with(grupo_de_causas_de_muerte, ' ') AND total IS NOT NULL
),
long AS (
  SELECT anio, causa,
    unnest(['menor_1', 'de_1_a_4', 'de_5_a_9', 'de_10_a_14', 'de_15_a_19', 'de_20_a_24', 'de_25_a_29', 'de_30_a_34',
            'de_35_a_39', 'de_40_a_44', 'de_45_a_49', 'de_50_a_54', 'de_55_a_59', 'de_60_a_64', 'de_65_a_69',
            'de_70_a_74', 'de_75_a_79', 'de_80_a_84', 'de_85_y_mas']) AS banda,
    unnest([menor_1, de_1_a_4, de_5_a_9, de_10_a_14, de_15_a_19, de_20_a_24, de_25_a_29, de_30_a_34, de_35_a_39,
            de_40_a_44, de_45_a_49, de_50_a_54, de_55_a_59, de_60_a_64, de_65_a_69, de_70_a_74, de_75_a_79,
            de_80_a_84, de_85_y_mas]) AS defunciones,
    unnest(range(1, 20)) AS ordinal
  FROM top
)
PIVOT (SELECT anio, CAST(ordinal AS INTEGER) AS ordinal, banda, causa, defunciones FROM long)
ON causa USING sum(defunciones) GROUP BY anio, ordinal, banda
