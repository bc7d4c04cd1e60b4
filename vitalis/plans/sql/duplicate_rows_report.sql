-- Exact repeated rows per raw table and file, with the counts the extra copies carry.
WITH dc AS (SELECT archivo, cantidad AS n, k FROM (SELECT *, count(*) AS k FROM deaths GROUP BY ALL)),
cc AS (SELECT archivo, cantidad AS n, k FROM (SELECT *, count(*) AS k FROM case_reports GROUP BY ALL)),
bc AS (
  SELECT archivo, CASE WHEN regexp_matches(coalesce(trim(CUENTA), ''), '^[0-9]+$') THEN try_cast(trim(CUENTA) AS BIGINT) END AS n, k
  FROM (SELECT *, count(*) AS k FROM birth_records GROUP BY ALL)
),
allc AS (
  SELECT 'deaths' AS tabla, * FROM dc
  UNION ALL SELECT 'case_reports', * FROM cc
  UNION ALL SELECT 'birth_records', * FROM bc
)
SELECT tabla, archivo, CAST(sum(k) AS BIGINT) AS filas, count(*) AS distintas,
       CAST(sum(k) - count(*) AS BIGINT) AS repetidas,
       CAST(coalesce(sum((k - 1) * n), 0) AS BIGINT) AS cantidad_repetida
FROM allc GROUP BY tabla, archivo
