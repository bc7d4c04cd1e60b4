WITH rows AS (SELECT DISTINCT * FROM birth_records_departments),
births AS (
  SELECT *, 2000 + CAST(regexp_extract(archivo, '([0-9][0-9])', 1) AS INTEGER) AS ANIO,
         CASE WHEN length(trim(DEPRES, ' ')) < 3 THEN lpad(trim(DEPRES, ' '), 3, '0') ELSE trim(DEPRES, ' ') END AS code,
         CAST(trim(CUENTA, ' ') AS BIGINT) AS n
  FROM rows WHERE regexp_full_match(trim(CUENTA, ' '), '[0-9]+')
),
counts AS (
  SELECT ANIO, PROVRES, code AS DEPRES, CAST(sum(n) AS BIGINT) AS TOTAL_NV,
         CAST(coalesce(sum(n) FILTER (IPESONAC = '1.Menos de 2500 gramos'), 0) AS BIGINT) AS BPN,
         CAST(coalesce(sum(n) FILTER (IMEDAD IN ('1.Menor de 15', '2.15 a 19')), 0) AS BIGINT) AS NV_MADRES_ADO,
         CAST(coalesce(sum(n) FILTER (regexp_matches(ITIEMGEST, '^[0-5]')), 0) AS BIGINT) AS NV_PRETERMINO,
         CAST(coalesce(sum(n) FILTER (IMINSTRUC = '1.Hasta Primaria/C.EGB Completa'), 0) AS BIGINT) AS NV_MADRE_ANALF
  FROM births GROUP BY ALL
)
SELECT *,
       CASE WHEN TOTAL_NV > 0 THEN round_even(BPN * 10000.0::DOUBLE / TOTAL_NV, 0) / 100 END AS PROP_BPN,
       CASE WHEN TOTAL_NV > 0 THEN round_even(NV_MADRES_ADO * 10000.0::DOUBLE / TOTAL_NV, 0) / 100 END AS PROP_MADRE_ADO,
       CASE WHEN TOTAL_NV > 0 THEN round_even(NV_PRETERMINO * 10000.0::DOUBLE / TOTAL_NV, 0) / 100 END AS PROP_PRETERMINO,
       CASE WHEN TOTAL_NV > 0 THEN round_even(NV_MADRE_ANALF * 10000.0::DOUBLE / TOTAL_NV, 0) / 100 END AS PROP_MADRE_ANALF
FROM counts
