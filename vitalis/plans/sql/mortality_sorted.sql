-- The year's strata numbered in published order: province as a number, then age, sex and group.
WITH s AS (
WITH d AS (SELECT DISTINCT * FROM deaths WHERE anio = 2022),
k AS (
  SELECT
    CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS IDPROV,
    grupo_edad AS EDAD,
    CASE lower(trim(sexo)) WHEN 'masculino' THEN 'Varones' WHEN 'femenino' THEN 'Mujeres'
         WHEN 'desconocido' THEN 'desconocido' WHEN 'indeterminado' THEN 'indeterminado' END AS SEXO,
    CASE WHEN c >= 'I00' AND c <= 'I99' AND c <> 'I46' THEN 'CV'
         WHEN c >= 'C00' AND c <= 'D48' THEN 'TUM'
         WHEN (c >= 'A00' AND c <= 'B99') OR (c >= 'J00' AND c <= 'J22') OR (c >= 'G00' AND c <= 'G03') THEN 'INF'
         WHEN (c >= 'V01' AND c <= 'V99') OR (c >= 'W00' AND c <= 'Y98') THEN 'CE'
         ELSE 'TLD' END AS grupo,
    cantidad
  FROM (SELECT *, substr(upper(trim(cie10_causa_id)), 1, 3) AS c FROM d)
),
base AS (
  SELECT IDPROV, EDAD, SEXO, grupo,
         CASE WHEN count(cantidad) = count(*) THEN sum(cantidad) END AS defunciones
  FROM k GROUP BY IDPROV, EDAD, SEXO, grupo
),
s1 AS (
  SELECT * FROM base
  UNION ALL
  SELECT IDPROV, EDAD, 'Ambos sexos', grupo,
         CASE WHEN count(defunciones) = count(*) THEN sum(defunciones) END
  FROM base GROUP BY IDPROV, EDAD, grupo
),
s2 AS (
  SELECT * FROM s1
  UNION ALL
  SELECT IDPROV, '07.TODAS LAS EDADES', SEXO, grupo,
         CASE WHEN count(defunciones) = count(*) THEN sum(defunciones) END
  FROM s1 GROUP BY IDPROV, SEXO, grupo
)
SELECT IDPROV, EDAD, SEXO, grupo, CAST(defunciones AS BIGINT) AS defunciones
FROM s2
WHERE (EDAD IS NULL OR EDAD <> '06.Sin especificar')
  AND (SEXO IS NULL OR SEXO NOT IN ('desconocido', 'indeterminado'))
  AND IDPROV NOT IN ('98', '99')
)
SELECT row_number() OVER (ORDER BY try_cast(IDPROV AS INTEGER) NULLS LAST, EDAD COLLATE "binary" NULLS LAST,
                          SEXO NULLS LAST, grupo NULLS LAST, IDPROV NULLS LAST) AS orden, *
FROM s
