-- The cause cross-tabs as one row per year, line and age band, sub-causes under their top-level cause.
WITH rows AS (
  SELECT * FROM cause_crosstab
  WHERE coalesce(total, menor_1, de_1_a_4, de_5_a_9, de_10_a_14, de_15_a_19, de_20_a_24, de_25_a_29, de_30_a_34,
                 de_35_a_39, de_40_a_44, de_45_a_49, de_50_a_54, de_55_a_59, de_60_a_64, de_65_a_69, de_70_a_74,
                 de_75_a_79, de_80_a_84, de_85_y_mas, sin_especificar) IS NOT NULL
),
h AS (
  SELECT *,
    last_value(CASE WHEN NOT starts_with(grupo_de_causas_de_muerte, ' ')
                    THEN regexp_replace(grupo_de_causas_de_muerte, '^\s+|\s+$', '', 'g') END IGNORE NULLS)
      OVER (PARTITION BY anio ORDER BY fila ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS causa,
    CASE WHEN starts_with(grupo_de_causas_de_muerte, ' ')
         THEN regexp_replace(grupo_de_causas_de_muerte, '^\s+|\s+$', '', 'g') END AS subcausa
  FROM rows
)
SELECT anio, fila, causa, subcausa, CAST(ordinal AS INTEGER) AS ordinal, banda, defunciones FROM (
  SELECT anio, fila, causa, subcausa,
    unnest(['menor_1', 'de_1_a_4', 'de_5_a_9', 'de_10_a_14', 'de_15_a_19', 'de_20_a_24', 'de_25_a_29', 'de_30_a_34',
            'de_35_a_39', 'de_40_a_44', 'de_45_a_49', 'de_50_a_54', 'de_55_a_59', 'de_60_a_64', 'de_65_a_69',
            'de_70_a_74', 'de_75_a_79', 'de_80_a_84', 'de_85_y_mas', 'sin_especificar']) AS banda,
    unnest([menor_1, de_1_a_4, de_5_a_9, de_10_a_14, de_15_a_19, de_20_a_24, de_25_a_29, de_30_a_34, de_35_a_39,
            de_40_a_44, de_45_a_49, de_50_a_54, de_55_a_59, de_60_a_64, de_65_a_69, de_70_a_74, de_75_a_79,
            de_80_a_84, de_85_y_mas, sin_especificar]) AS defunciones,
    unnest(range(1, 21)) AS ordinal
  FROM h)
