-- Distinct active people and active rows per extract month and carrier, with the registered name.
WITH agg AS (
  SELECT ref_month, CD_OPERADORA,
    CAST(count(DISTINCT ID_BENEFICIARIO) AS BIGINT) AS persons,
    CAST(count(*) AS BIGINT) AS rows
  FROM beneficiaries WHERE TP_SITUACAO = 'ATIVO'
  GROUP BY ref_month, CD_OPERADORA
)
SELECT a.ref_month, a.CD_OPERADORA, c.NM_RAZAO_SOCIAL, a.persons, a.rows
FROM agg a LEFT JOIN carriers c ON a.CD_OPERADORA = c.CD_OPERADORA
