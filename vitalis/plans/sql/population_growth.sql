-- Yearly both-sexes population of each area and its growth on the year before.
WITH t AS (
  SELECT ano, codigo, min(localidad) AS localidad, sum(poblacion) AS poblacion
  FROM population_history
  WHERE sexo = 'Ambos sexos' AND try_cast(split_part(gredad, '.', 1) AS INTEGER) BETWEEN 1 AND 17
  GROUP BY ano, codigo
)
SELECT a.ano, a.codigo, a.localidad, CAST(a.poblacion AS BIGINT) AS poblacion,
       CASE WHEN b.poblacion <> 0 THEN a.poblacion / b.poblacion - 1 END AS crecimiento
FROM t a LEFT JOIN t b ON b.codigo = a.codigo AND b.ano = a.ano - 1
