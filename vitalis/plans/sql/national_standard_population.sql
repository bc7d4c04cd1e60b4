-- Both-sexes national population of 2000 and 2010 by the five vital bands.
WITH r AS (
  SELECT *, try_cast(split_part(gredad, '.', 1) AS INTEGER) AS o FROM population_history
  WHERE codigo = 1 AND sexo = 'Ambos sexos' AND ano IN (2000, 2010)
)
SELECT ano, min(codigo) AS codigo, min(localidad) AS localidad,
  CASE WHEN o BETWEEN 1 AND 3 THEN '01.De a 0  a 14 anios' WHEN o BETWEEN 4 AND 7 THEN '02.De 15 a 34 anios'
       WHEN o BETWEEN 8 AND 11 THEN '03.De 35 a 54 anios' WHEN o BETWEEN 12 AND 15 THEN '04.De 55 a 74 anios'
       WHEN o BETWEEN 16 AND 17 THEN '05.De 75 anios y mas' END AS EDAD,
  min(sexo) AS sexo, CAST(sum(poblacion) AS BIGINT) AS poblacion
FROM r GROUP BY ano, EDAD
