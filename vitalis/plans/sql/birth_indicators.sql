-- Live births and four risk indicators by year and province; header rows and
-- unreadable counts left out, repeats once, strict conditional sums.
WITH b AS (
  SELECT DISTINCT * FROM birth_records WHERE PROVRES IS DISTINCT FROM 'PROVRES'
),
r AS (
  SELECT CAST(2000 + CAST(regexp_extract(archivo, '(\d\d)', 1) AS INTEGER) AS INTEGER) AS ANIO, PROVRES,
         try_cast(trim(CUENTA) AS BIGINT) AS n,
         CASE WHEN IPESONAC IS NULL THEN NULL WHEN IPESONAC = '1.Menos de 2500 gramos' THEN 1 ELSE 0 END AS c_bpn,
         CASE WHEN IMEDAD IN ('1.Menor de 15', '2.15 a 19') THEN 1 ELSE 0 END AS c_ado,
         CASE WHEN regexp_matches(substr(ITIEMGEST, 1, 1), '^[0-9]$')
              THEN CASE WHEN CAST(substr(ITIEMGEST, 1, 1) AS INTEGER) < 6 THEN 1 ELSE 0 END END AS c_pre,
         CASE WHEN IMINSTRUC IS NULL THEN NULL WHEN IMINSTRUC = '1.Hasta Primaria/C.EGB Completa' THEN 1 ELSE 0 END AS c_analf
  FROM b WHERE regexp_matches(coalesce(trim(CUENTA), ''), '^[0-9]+$')
),
g AS (
  SELECT ANIO, PROVRES, sum(n) AS TOTAL_NV,
         CASE WHEN count(c_bpn) = count(*) THEN sum(n * c_bpn) END AS BPN,
         sum(n * c_ado) AS NV_MADRES_ADO,
         CASE WHEN count(c_pre) = count(*) THEN sum(n * c_pre) END AS NV_PRETERMINO,
         CASE WHEN count(c_analf) = count(*) THEN sum(n * c_analf) END AS NV_MADRE_ANALF
  FROM r GROUP BY ANIO, PROVRES
)
SELECT ANIO, PROVRES, CAST(TOTAL_NV AS BIGINT) AS TOTAL_NV, CAST(BPN AS BIGINT) AS BPN,
       CAST(NV_MADRES_ADO AS BIGINT) AS NV_MADRES_ADO, CAST(NV_PRETERMINO AS BIGINT) AS NV_PRETERMINO,
       CAST(NV_MADRE_ANALF AS BIGINT) AS NV_MADRE_ANALF,
       CASE WHEN TOTAL_NV <> 0 THEN round_even(BPN * 10000.0 / TOTAL_NV, 0) / 100 END AS PROP_BPN,
       CASE WHEN TOTAL_NV <> 0 THEN round_even(NV_MADRES_ADO * 10000.0 / TOTAL_NV, 0) / 100 END AS PROP_MADRE_ADO,
       CASE WHEN TOTAL_NV <> 0 THEN round_even(NV_PRETERMINO * 10000.0 / TOTAL_NV, 0) / 100 END AS PROP_PRETERMINO,
       CASE WHEN TOTAL_NV <> 0 THEN round_even(NV_MADRE_ANALF * 10000.0 / TOTAL_NV, 0) / 100 END AS PROP_MADRE_ANALF
FROM g
