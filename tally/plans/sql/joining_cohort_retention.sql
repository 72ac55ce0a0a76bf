-- People of each joining month that are active in every later month.
WITH active AS (
  SELECT DISTINCT ID_BENEFICIARIO, ref_month FROM beneficiaries WHERE TP_SITUACAO = 'ATIVO'
), people AS (
  SELECT ID_BENEFICIARIO, min(ref_month) AS cohort_month FROM active GROUP BY 1
), cohorts AS (
  SELECT cohort_month, count(*) AS joined FROM people GROUP BY 1
), counts AS (
  SELECT cohort_month, ref_month, count(*) AS active FROM people JOIN active USING (ID_BENEFICIARIO) GROUP BY 1, 2
)
SELECT c.cohort_month, m.ref_month, c.joined, coalesce(n.active, 0) AS active, coalesce(n.active, 0) / c.joined AS share
FROM cohorts c JOIN (SELECT DISTINCT ref_month FROM beneficiaries) m ON m.ref_month >= c.cohort_month
LEFT JOIN counts n ON n.cohort_month = c.cohort_month AND n.ref_month = m.ref_month
