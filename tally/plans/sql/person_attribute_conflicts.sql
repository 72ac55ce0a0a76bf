-- People whose sex or readable birth date differs across their rows.
WITH p AS (
  SELECT ID_BENEFICIARIO,
    CAST(count(DISTINCT CASE WHEN upper(trim(TP_SEXO)) <> '' THEN upper(trim(TP_SEXO)) END) AS BIGINT) AS sexes,
    CAST(count(DISTINCT CASE WHEN regexp_full_match(DT_NASCIMENTO, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                        THEN try_strptime(DT_NASCIMENTO, '%d/%m/%Y')::DATE END) AS BIGINT) AS birth_dates,
    CAST(count(*) AS BIGINT) AS rows
  FROM beneficiaries GROUP BY ID_BENEFICIARIO
)
SELECT * FROM p WHERE sexes > 1 OR birth_dates > 1
