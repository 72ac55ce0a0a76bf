-- People by the number of memberships (carrier and plan) they hold at once, per month.
WITH lines AS (
  SELECT * FROM beneficiaries
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC) = 1
), people AS (
  SELECT ref_month, ID_BENEFICIARIO, count(DISTINCT concat(CD_OPERADORA, '|', coalesce('=' || NM_PLANO, ''))) AS memberships
  FROM lines WHERE TP_SITUACAO = 'ATIVO' GROUP BY ALL
)
SELECT ref_month, memberships, count(*) AS persons FROM people GROUP BY ALL
