-- Active people per month and region as known at the end of every calendar month, counted anew for each; changes only.
WITH months AS (
  SELECT strftime(unnest(generate_series(date_trunc('month', min(loaded_at)), max(loaded_at), INTERVAL 1 MONTH)), '%Y%m') AS vintage
  FROM beneficiaries
), known AS (
  SELECT v.vintage, b.* FROM months v JOIN beneficiaries b ON strftime(b.loaded_at, '%Y%m') <= v.vintage
  QUALIFY row_number() OVER (PARTITION BY v.vintage, source_file, line_no ORDER BY loaded_at DESC) = 1
), counted AS (
  SELECT vintage, ref_month, REGIAO, count(DISTINCT ID_BENEFICIARIO) AS persons
  FROM known LEFT JOIN state_regions r ON upper(trim(known.SG_UF)) = r.SG_UF
  WHERE TP_SITUACAO = 'ATIVO' GROUP BY ALL
), everywhere AS (
  SELECT v.vintage, g.ref_month, g.REGIAO, coalesce(c.persons, 0) AS persons
  FROM months v CROSS JOIN (SELECT DISTINCT ref_month, REGIAO FROM counted) g
  LEFT JOIN counted c ON c.vintage = v.vintage AND c.ref_month = g.ref_month AND c.REGIAO IS NOT DISTINCT FROM g.REGIAO
), compared AS (
  SELECT *, coalesce(lag(persons) OVER (PARTITION BY ref_month, REGIAO ORDER BY vintage), 0) AS previous FROM everywhere
)
SELECT vintage, ref_month, REGIAO, persons, previous, persons - previous AS change FROM compared WHERE persons <> previous
