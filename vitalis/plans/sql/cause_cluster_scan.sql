-- For every province and cause code the run of one to nine years with the highest scan score.
WITH k AS (
  SELECT anio, coalesce(cantidad, 0) AS n, substr(upper(trim(cie10_causa_id)), 1, 3) AS causa, CASE WHEN regexp_matches(trim(jurisdiccion_de_residencia_id), '^[0-9]$')
         THEN '0' || trim(jurisdiccion_de_residencia_id) ELSE trim(jurisdiccion_de_residencia_id) END AS IDPROV
  FROM (SELECT DISTINCT * FROM deaths)
),
d AS (SELECT IDPROV, causa, anio, sum(n) AS n FROM k WHERE causa <> '' AND IDPROV NOT IN ('98', '99') GROUP BY ALL),
runs AS (
  SELECT CAST(a.range AS INTEGER) AS desde, CAST(a.range + l.range - 1 AS INTEGER) AS hasta
  FROM range(2005, 2024) a, range(1, 10) l WHERE a.range + l.range - 1 <= 2023
),
nation AS (SELECT causa, desde, hasta, sum(n) AS n FROM d JOIN runs ON anio BETWEEN desde AND hasta GROUP BY ALL),
own AS (SELECT IDPROV, causa, desde, hasta, sum(n) AS c FROM d JOIN runs ON anio BETWEEN desde AND hasta GROUP BY ALL),
s AS (
  SELECT o.*, CAST(p.n AS DOUBLE) * nation.n / t.n AS e, CAST(t.n AS DOUBLE) AS total
  FROM own o JOIN nation USING (causa, desde, hasta)
  JOIN (SELECT causa, sum(n) AS n FROM d GROUP BY ALL HAVING sum(n) > 0) t USING (causa)
  JOIN (SELECT IDPROV, causa, sum(n) AS n FROM d GROUP BY ALL) p USING (IDPROV, causa)
),
scored AS (
  SELECT *, CASE WHEN c > e THEN c * ln(c / e) + CASE WHEN total > c THEN (total - c) * ln((total - c) / (total - e)) ELSE 0 END ELSE 0 END AS score
  FROM s
),
best AS (SELECT *, max(score) OVER (PARTITION BY IDPROV, causa) AS highest FROM scored)
SELECT IDPROV, causa, desde, hasta, CAST(c AS BIGINT) AS observadas, e AS esperadas, score AS puntaje
FROM best WHERE highest > 1e-9 AND score > highest * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY IDPROV, causa ORDER BY hasta - desde, desde) = 1
