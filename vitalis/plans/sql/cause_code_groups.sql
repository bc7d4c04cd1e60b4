-- Every raw cause code with its normalised three-character code and group.
WITH g AS (SELECT cie10_causa_id, count(*) AS filas FROM deaths GROUP BY cie10_causa_id),
c AS (
  SELECT *, CASE WHEN upper(trim(cie10_causa_id)) = '' THEN NULL ELSE substr(upper(trim(cie10_causa_id)), 1, 3) END AS codigo
  FROM g
)
SELECT cie10_causa_id, codigo,
  CASE WHEN codigo >= 'I00' AND codigo <= 'I99' AND codigo <> 'I46' THEN 'CV'
       WHEN codigo >= 'C00' AND codigo <= 'D48' THEN 'TUM'
       WHEN (codigo >= 'A00' AND codigo <= 'B99') OR (codigo >= 'J00' AND codigo <= 'J22') OR (codigo >= 'G00' AND codigo <= 'G03') THEN 'INF'
       WHEN (codigo >= 'V01' AND codigo <= 'V99') OR (codigo >= 'W00' AND codigo <= 'Y98') THEN 'CE'
       ELSE 'TLD' END AS grupo,
  filas
FROM c
