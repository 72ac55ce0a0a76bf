-- Every raw sex value with its rows, validity as written and normal form.
SELECT TP_SEXO, CAST(count(*) AS BIGINT) AS rows,
  coalesce(TP_SEXO IN ('F', 'M'), false) AS valid,
  CASE WHEN upper(trim(TP_SEXO)) IN ('F', 'M') THEN upper(trim(TP_SEXO)) END AS normalized
FROM beneficiaries GROUP BY TP_SEXO
