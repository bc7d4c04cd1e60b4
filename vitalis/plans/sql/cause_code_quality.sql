-- Death rows by the form of their cause code, first form that applies.
SELECT anio,
  CASE WHEN cie10_causa_id IS NULL THEN 'nula'
       WHEN trim(cie10_causa_id) = '' THEN 'vacia'
       WHEN cie10_causa_id <> trim(cie10_causa_id) THEN 'espacios'
       WHEN cie10_causa_id <> upper(cie10_causa_id) THEN 'minusculas'
       WHEN length(cie10_causa_id) = 4 THEN 'cuatro'
       WHEN regexp_matches(cie10_causa_id, '^[A-Z][0-9][0-9]$') THEN 'tres'
       ELSE 'otra' END AS forma,
  count(*) AS filas, CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS defunciones
FROM deaths GROUP BY ALL
