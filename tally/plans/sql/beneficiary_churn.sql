-- People staying, leaving and joining the active set, per month after the first.
WITH act AS (
  SELECT DISTINCT ID_BENEFICIARIO, ref_month FROM beneficiaries WHERE TP_SITUACAO = 'ATIVO'
), months AS (
  SELECT DISTINCT ref_month FROM beneficiaries
), m AS (
  SELECT ref_month, strftime(strptime(ref_month, '%Y%m') - INTERVAL 1 MONTH, '%Y%m') AS prev
  FROM months WHERE ref_month > (SELECT min(ref_month) FROM months)
)
SELECT m.ref_month,
  CAST((SELECT count(*) FROM act c JOIN act p ON c.ID_BENEFICIARIO = p.ID_BENEFICIARIO
        WHERE c.ref_month = m.ref_month AND p.ref_month = m.prev) AS BIGINT) AS staying,
  CAST((SELECT count(*) FROM act p WHERE p.ref_month = m.prev AND NOT EXISTS
        (SELECT 1 FROM act c WHERE c.ID_BENEFICIARIO = p.ID_BENEFICIARIO AND c.ref_month = m.ref_month)) AS BIGINT)
    AS leaving,
  CAST((SELECT count(*) FROM act c WHERE c.ref_month = m.ref_month AND NOT EXISTS
        (SELECT 1 FROM act p WHERE p.ID_BENEFICIARIO = c.ID_BENEFICIARIO AND p.ref_month = m.prev)) AS BIGINT)
    AS joining
FROM m
