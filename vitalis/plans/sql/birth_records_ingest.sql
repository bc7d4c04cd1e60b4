-- Clean birth records: header rows and unreadable counts left out, repeats once, count as a number.
SELECT CAST(2000 + CAST(regexp_extract(archivo, '(\d\d)', 1) AS INTEGER) AS INTEGER) AS ANIO,
       PROVRES, TIPPARTO, SEXO, IMEDAD, ITIEMGEST, IMINSTRUC, IPESONAC, try_cast(trim(CUENTA) AS BIGINT) AS CUENTA
FROM (SELECT DISTINCT * FROM birth_records WHERE PROVRES IS DISTINCT FROM 'PROVRES')
WHERE regexp_matches(coalesce(trim(CUENTA), ''), '^[0-9]+$')
