-- Deduplicated lines failing validation, with every applying reason in order.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at DESC) AS n
  FROM beneficiaries
), lines AS (
  SELECT source_file, line_no, loaded_at, ref_month, TP_SEXO, SG_UF, CD_OPERADORA,
    CASE WHEN regexp_full_match(DT_NASCIMENTO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN try_strptime(DT_NASCIMENTO, '%d/%m/%Y')::DATE END AS birth
  FROM ranked WHERE n = 1
), checked AS (
  SELECT l.source_file, l.line_no, l.loaded_at,
    list_filter([
      CASE WHEN l.TP_SEXO IS NULL OR l.TP_SEXO NOT IN ('F', 'M') THEN 'sex' END,
      CASE WHEN l.birth IS NULL OR l.birth > last_day(strptime(l.ref_month, '%Y%m')::DATE) THEN 'birth_date' END,
      CASE WHEN r.SG_UF IS NULL THEN 'state' END,
      CASE WHEN c.CD_OPERADORA IS NULL THEN 'carrier' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM lines l
  LEFT JOIN state_regions r ON l.SG_UF = r.SG_UF
  LEFT JOIN carriers c ON l.CD_OPERADORA = c.CD_OPERADORA
)
SELECT source_file, line_no, loaded_at, reasons FROM checked WHERE len(reasons) > 0
