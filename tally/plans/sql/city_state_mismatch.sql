-- Rows whose registered city lies in another state than the row's state code.
SELECT b.SG_UF AS row_uf, m.SG_UF AS city_uf, CAST(count(*) AS BIGINT) AS rows
FROM beneficiaries b JOIN municipalities m ON b.CD_MUNICIPIO = m.CD_MUNICIPIO
WHERE b.SG_UF IS NULL OR upper(trim(b.SG_UF)) = '' OR upper(trim(b.SG_UF)) <> m.SG_UF
GROUP BY 1, 2
