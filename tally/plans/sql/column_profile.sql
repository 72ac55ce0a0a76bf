-- Profile of each beneficiary column.
SELECT 'source_file' AS column_name, CAST(count(source_file) AS BIGINT) AS non_null, CAST(count(DISTINCT source_file) AS BIGINT) AS distinct_values, CAST(min(source_file) AS VARCHAR) AS min_value, CAST(max(source_file) AS VARCHAR) AS max_value FROM beneficiaries
UNION ALL
SELECT 'line_no' AS column_name, CAST(count(line_no) AS BIGINT) AS non_null, CAST(count(DISTINCT line_no) AS BIGINT) AS distinct_values, CAST(min(line_no) AS VARCHAR) AS min_value, CAST(max(line_no) AS VARCHAR) AS max_value FROM beneficiaries
UNION ALL
SELECT 'loaded_at' AS column_name, CAST(count(loaded_at) AS BIGINT) AS non_null, CAST(count(DISTINCT loaded_at) AS BIGINT) AS distinct_values, strftime(timezone('UTC', min(loaded_at)), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(timezone('UTC', max(loaded_at)), '%Y-%m-%d %H:%M:%S') AS max_value FROM beneficiaries
UNION ALL
SELECT 'ref_month' AS column_name, CAST(count(ref_month) AS BIGINT) AS non_null, CAST(count(DISTINCT ref_month) AS BIGINT) AS distinct_values, CAST(min(ref_month) AS VARCHAR) AS min_value, CAST(max(ref_month) AS VARCHAR) AS max_value FROM beneficiaries
UNION ALL
SELECT 'ID_BENEFICIARIO' AS column_name, CAST(count(ID_BENEFICIARIO) AS BIGINT) AS non_null, CAST(count(DISTINCT ID_BENEFICIARIO) AS BIGINT) AS distinct_values, CAST(min(ID_BENEFICIARIO) AS VARCHAR) AS min_value, CAST(max(ID_BENEFICIARIO) AS VARCHAR) AS max_value FROM beneficiaries
UNION ALL
SELECT 'CD_OPERADORA' AS column_name, CAST(count(CD_OPERADORA) AS BIGINT) AS non_null, CAST(count(DISTINCT CD_OPERADORA) AS BIGINT) AS distinct_values, CAST(min(CD_OPERADORA) AS VARCHAR) AS min_value, CAST(max(CD_OPERADORA) AS VARCHAR) AS max_value FROM beneficiaries
UNION ALL
SELECT 'TP_SITUACAO' AS column_name, CAST(count(TP_SITUACAO) AS BIGINT) AS non_null, CAST(count(DISTINCT TP_SITUACAO) AS BIGINT) AS distinct_values, CAST(min(TP_SITUACAO) AS VARCHAR) AS min_value, CAST(max(TP_SITUACAO) AS VARCHAR) AS max_value FROM beneficiaries
UNION ALL
SELECT 'TP_SEXO' AS column_name, CAST(count(TP_SEXO) AS BIGINT) AS non_null, CAST(count(DISTINCT TP_SEXO) AS BIGINT) AS distinct_values, CAST(min(TP_SEXO) AS VARCHAR) AS min_value, CAST(max(TP_SEXO) AS VARCHAR) AS max_value FROM beneficiaries
UNION ALL
SELECT 'DT_NASCIMENTO' AS column_name, CAST(count(DT_NASCIMENTO) AS BIGINT) AS non_null, CAST(count(DISTINCT DT_NASCIMENTO) AS BIGINT) AS distinct_values, CAST(min(DT_NASCIMENTO) AS VARCHAR) AS min_value, CAST(max(DT_NASCIMENTO) AS VARCHAR) AS max_value FROM beneficiaries
UNION ALL
SELECT 'SG_UF' AS column_name, CAST(count(SG_UF) AS BIGINT) AS non_null, CAST(count(DISTINCT SG_UF) AS BIGINT) AS distinct_values, CAST(min(SG_UF) AS VARCHAR) AS min_value, CAST(max(SG_UF) AS VARCHAR) AS max_value FROM beneficiaries
UNION ALL
SELECT 'CD_MUNICIPIO' AS column_name, CAST(count(CD_MUNICIPIO) AS BIGINT) AS non_null, CAST(count(DISTINCT CD_MUNICIPIO) AS BIGINT) AS distinct_values, CAST(min(CD_MUNICIPIO) AS VARCHAR) AS min_value, CAST(max(CD_MUNICIPIO) AS VARCHAR) AS max_value FROM beneficiaries
UNION ALL
SELECT 'NM_PLANO' AS column_name, CAST(count(NM_PLANO) AS BIGINT) AS non_null, CAST(count(DISTINCT NM_PLANO) AS BIGINT) AS distinct_values, CAST(min(NM_PLANO) AS VARCHAR) AS min_value, CAST(max(NM_PLANO) AS VARCHAR) AS max_value FROM beneficiaries
