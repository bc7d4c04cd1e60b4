-- Deaths of 2020-2023 against the mean of 2015-2019 by province and cause group.
WITH d AS (SELECT DISTINCT * FROM deaths WHERE anio BETWEEN 2015 AND 2023),
k AS (
  SELECT anio, cantidad,
    CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS provincia,
    CASE WHEN c >= 'I00' AND c <= 'I99' AND c <> 'I46' THEN 'CV'
         WHEN c >= 'C00' AND c <= 'D48' THEN 'TUM'
         WHEN (c >= 'A00' AND c <= 'B99') OR (c >= 'J00' AND c <= 'J22') OR (c >= 'G00' AND c <= 'G03') THEN 'INF'
         WHEN (c >= 'V01' AND c <= 'V99') OR (c >= 'W00' AND c <= 'Y98') THEN 'CE'
         ELSE 'TLD' END AS grupo
  FROM (SELECT *, substr(upper(trim(cie10_causa_id)), 1, 3) AS c FROM d)
),
yearly AS (
  SELECT provincia, grupo, anio, coalesce(sum(cantidad), 0) AS n
  FROM k WHERE provincia NOT IN ('98', '99') GROUP BY ALL
),
combos AS (SELECT DISTINCT provincia, grupo FROM yearly),
base AS (SELECT provincia, grupo, coalesce(sum(n) FILTER (WHERE anio BETWEEN 2015 AND 2019), 0) / 5.0 AS esperadas FROM yearly GROUP BY ALL),
years AS (SELECT unnest([2020, 2021, 2022, 2023]) AS anio)
SELECT y.anio, c.provincia, c.grupo, CAST(coalesce(o.n, 0) AS BIGINT) AS observadas, b.esperadas,
       coalesce(o.n, 0) - b.esperadas AS exceso,
       CASE WHEN b.esperadas <> 0 THEN coalesce(o.n, 0) / b.esperadas END AS razon
FROM combos c CROSS JOIN years y
JOIN base b USING (provincia, grupo)
LEFT JOIN yearly o ON o.provincia = c.provincia AND o.grupo = c.grupo AND o.anio = y.anio
