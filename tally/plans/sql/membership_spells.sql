-- Longest runs of consecutive calendar months in which a person is active with a carrier.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC) AS n FROM beneficiaries
), months AS (
  SELECT DISTINCT ID_BENEFICIARIO, CD_OPERADORA, strptime(ref_month, '%Y%m')::DATE AS month
  FROM latest WHERE n = 1 AND TP_SITUACAO = 'ATIVO'
), marked AS (
  SELECT *, coalesce(lag(month) OVER w + INTERVAL 1 MONTH = month, false) AS goes_on
  FROM months WINDOW w AS (PARTITION BY ID_BENEFICIARIO, CD_OPERADORA ORDER BY month)
), numbered AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY ID_BENEFICIARIO, CD_OPERADORA ORDER BY month) AS spell FROM marked
)
SELECT ID_BENEFICIARIO, CD_OPERADORA, strftime(min(month), '%Y%m') AS first_month, strftime(max(month), '%Y%m') AS last_month,
  count(*) AS months, strftime(max(month), '%Y%m') = (SELECT max(ref_month) FROM beneficiaries) AS ongoing
FROM numbered GROUP BY ID_BENEFICIARIO, CD_OPERADORA, spell
