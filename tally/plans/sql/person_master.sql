-- One record per person; each attribute from the latest month with a usable value, the least of that month.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC) AS n FROM beneficiaries
), lines AS (
  SELECT ID_BENEFICIARIO AS id, ref_month, TP_SITUACAO,
    CASE WHEN upper(trim(TP_SEXO)) IN ('F', 'M') THEN upper(trim(TP_SEXO)) END AS sex,
    CASE WHEN regexp_full_match(trim(DT_NASCIMENTO), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(trim(DT_NASCIMENTO), '%d/%m/%Y')::DATE END AS born,
    CASE WHEN upper(trim(SG_UF)) IN (SELECT SG_UF FROM state_regions) THEN upper(trim(SG_UF)) END AS state,
    CASE WHEN CD_MUNICIPIO IN (SELECT CD_MUNICIPIO FROM municipalities) THEN CD_MUNICIPIO END AS city
  FROM latest WHERE n = 1
), usable AS (
  SELECT * REPLACE (CASE WHEN born <= last_day(strptime(ref_month, '%Y%m')::DATE) THEN born END AS born) FROM lines
), sexes AS (
  SELECT id, sex FROM usable WHERE sex IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY ref_month DESC, sex) = 1
), births AS (
  SELECT id, born FROM usable WHERE born IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY ref_month DESC, born) = 1
), states AS (
  SELECT id, state FROM usable WHERE state IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY ref_month DESC, state) = 1
), cities AS (
  SELECT id, city FROM usable WHERE city IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY ref_month DESC, city) = 1
), people AS (
  SELECT id, min(ref_month) AS first_month, max(ref_month) AS last_month, count(DISTINCT ref_month) AS months,
    coalesce(bool_or(TP_SITUACAO = 'ATIVO' AND ref_month = (SELECT max(ref_month) FROM beneficiaries)), false) AS active
  FROM usable GROUP BY id
)
SELECT id AS ID_BENEFICIARIO, sex, born AS birth_date, state AS SG_UF, city AS CD_MUNICIPIO, first_month, last_month, months, active
FROM people LEFT JOIN sexes USING (id) LEFT JOIN births USING (id) LEFT JOIN states USING (id) LEFT JOIN cities USING (id)
