-- Top ten carriers per known state by rows, with their share of the state's rows.
WITH c AS (
  SELECT b.SG_UF, b.CD_OPERADORA, count(*) AS rows
  FROM beneficiaries b WHERE b.SG_UF IN (SELECT SG_UF FROM state_regions)
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY SG_UF ORDER BY rows DESC, CD_OPERADORA) AS rank,
    sum(rows) OVER (PARTITION BY SG_UF) AS state_rows
  FROM c
)
SELECT r.SG_UF, CAST(r.rank AS INTEGER) AS rank, r.CD_OPERADORA, k.NM_RAZAO_SOCIAL, CAST(r.rows AS BIGINT) AS rows,
  CAST(r.rows AS DOUBLE) / r.state_rows AS share
FROM r LEFT JOIN carriers k ON r.CD_OPERADORA = k.CD_OPERADORA
WHERE r.rank <= 10
