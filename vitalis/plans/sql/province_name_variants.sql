-- Every spelling of each province name with its rows; the most frequent trimmed spelling is canonical.
WITH s AS (
  SELECT CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
              THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS provincia,
         jurisdicion_residencia_nombre AS nombre, count(*) AS filas
  FROM deaths GROUP BY ALL
),
t AS (SELECT provincia, trim(nombre) AS tn, sum(filas) AS n FROM s WHERE nombre IS NOT NULL GROUP BY ALL),
best AS (
  SELECT provincia, tn FROM (
    SELECT *, row_number() OVER (PARTITION BY provincia ORDER BY n DESC, tn ASC) AS rk FROM t) WHERE rk = 1
)
SELECT s.provincia, s.nombre, s.filas, coalesce(trim(s.nombre) = b.tn, false) AS canonico
FROM s LEFT JOIN best b USING (provincia)
