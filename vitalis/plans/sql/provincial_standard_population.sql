-- Province-total population by the nine surveillance bands, years up to 2010.
WITH r AS (
  SELECT *, try_cast(split_part(GRUPEDAD, '.', 1) AS INTEGER) AS o,
         try_cast(replace(VALOR, ',', '.') AS DECIMAL(18, 4)) AS v
  FROM population_departments
  WHERE DEPARTAMENTO = 'TOTAL' AND SEXO = 'Ambos Sexos' AND ANO <= 2010 AND GRUPEDAD <> '18.TOTAL'
)
SELECT ANO, LINK, DEPARTAMENTO,
  CASE WHEN o = 1 THEN '1.0-4' WHEN o = 2 THEN '2.5-9' WHEN o = 3 THEN '3.10-14' WHEN o = 4 THEN '4.15-19'
       WHEN o = 5 THEN '5.20-24' WHEN o BETWEEN 6 AND 7 THEN '6.25-34' WHEN o BETWEEN 8 AND 9 THEN '7.35-44'
       WHEN o BETWEEN 10 AND 13 THEN '8.45-64' WHEN o BETWEEN 14 AND 17 THEN '9.+ de 65' END AS GREDAD_EPI,
  CAST(coalesce(sum(v), 0) AS DECIMAL(18, 4)) AS POBLACION
FROM r GROUP BY ANO, LINK, DEPARTAMENTO, GREDAD_EPI
