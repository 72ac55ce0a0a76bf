-- Missing values per column of the beneficiary extract.
SELECT 'source_file' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(source_file IS NULL) AS BIGINT) AS nulls, CAST(count_if(regexp_full_match(source_file, '\s*')) AS BIGINT) AS blanks, CAST(count_if(trim(source_file) IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')) AS BIGINT) AS null_tokens FROM beneficiaries
UNION ALL
SELECT 'line_no' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(line_no IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_tokens FROM beneficiaries
UNION ALL
SELECT 'loaded_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(loaded_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_tokens FROM beneficiaries
UNION ALL
SELECT 'ref_month' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(ref_month IS NULL) AS BIGINT) AS nulls, CAST(count_if(regexp_full_match(ref_month, '\s*')) AS BIGINT) AS blanks, CAST(count_if(trim(ref_month) IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')) AS BIGINT) AS null_tokens FROM beneficiaries
UNION ALL
SELECT 'ID_BENEFICIARIO' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(ID_BENEFICIARIO IS NULL) AS BIGINT) AS nulls, CAST(count_if(regexp_full_match(ID_BENEFICIARIO, '\s*')) AS BIGINT) AS blanks, CAST(count_if(trim(ID_BENEFICIARIO) IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')) AS BIGINT) AS null_tokens FROM beneficiaries
UNION ALL
SELECT 'CD_OPERADORA' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(CD_OPERADORA IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_tokens FROM beneficiaries
UNION ALL
SELECT 'TP_SITUACAO' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(TP_SITUACAO IS NULL) AS BIGINT) AS nulls, CAST(count_if(regexp_full_match(TP_SITUACAO, '\s*')) AS BIGINT) AS blanks, CAST(count_if(trim(TP_SITUACAO) IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')) AS BIGINT) AS null_tokens FROM beneficiaries
UNION ALL
SELECT 'TP_SEXO' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(TP_SEXO IS NULL) AS BIGINT) AS nulls, CAST(count_if(regexp_full_match(TP_SEXO, '\s*')) AS BIGINT) AS blanks, CAST(count_if(trim(TP_SEXO) IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')) AS BIGINT) AS null_tokens FROM beneficiaries
UNION ALL
SELECT 'DT_NASCIMENTO' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(DT_NASCIMENTO IS NULL) AS BIGINT) AS nulls, CAST(count_if(regexp_full_match(DT_NASCIMENTO, '\s*')) AS BIGINT) AS blanks, CAST(count_if(trim(DT_NASCIMENTO) IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')) AS BIGINT) AS null_tokens FROM beneficiaries
UNION ALL
SELECT 'SG_UF' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(SG_UF IS NULL) AS BIGINT) AS nulls, CAST(count_if(regexp_full_match(SG_UF, '\s*')) AS BIGINT) AS blanks, CAST(count_if(trim(SG_UF) IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')) AS BIGINT) AS null_tokens FROM beneficiaries
UNION ALL
SELECT 'CD_MUNICIPIO' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(CD_MUNICIPIO IS NULL) AS BIGINT) AS nulls, CAST(count_if(regexp_full_match(CD_MUNICIPIO, '\s*')) AS BIGINT) AS blanks, CAST(count_if(trim(CD_MUNICIPIO) IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')) AS BIGINT) AS null_tokens FROM beneficiaries
UNION ALL
SELECT 'NM_PLANO' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(NM_PLANO IS NULL) AS BIGINT) AS nulls, CAST(count_if(regexp_full_match(NM_PLANO, '\s*')) AS BIGINT) AS blanks, CAST(count_if(trim(NM_PLANO) IN ('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')) AS BIGINT) AS null_tokens FROM beneficiaries
