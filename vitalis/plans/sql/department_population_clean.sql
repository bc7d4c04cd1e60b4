-- Department population as numbers with stored totals flagged and decimal commas read.
SELECT ANO, LINK, substr(LINK, 1, 2) AS provincia, substr(LINK, 3) AS departamento, DEPARTAMENTO AS nombre,
  CASE lower(trim(SEXO)) WHEN 'ambos sexos' THEN 'Ambos sexos' WHEN 'varones' THEN 'Varones'
       WHEN 'mujeres' THEN 'Mujeres' ELSE SEXO END AS sexo,
  try_cast(split_part(GRUPEDAD, '.', 1) AS INTEGER) AS ordinal,
  substr(LINK, 3) = '000' OR coalesce(try_cast(split_part(GRUPEDAD, '.', 1) AS INTEGER) = 18, false) AS es_total,
  try_cast(replace(VALOR, ',', '.') AS DECIMAL(18, 4)) AS poblacion
FROM population_departments
