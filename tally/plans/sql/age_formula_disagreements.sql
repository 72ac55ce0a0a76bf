-- Rows whose day-count age differs from the calendar age, per pair of ages.
WITH b AS (
  SELECT try_strptime(DT_NASCIMENTO, '%d/%m/%Y')::DATE AS birth FROM beneficiaries
  WHERE regexp_full_match(DT_NASCIMENTO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
    AND try_strptime(DT_NASCIMENTO, '%d/%m/%Y') IS NOT NULL
), a AS (
  SELECT CAST(floor(datediff('day', birth, DATE '2021-03-15') / 365.25) AS INTEGER) AS age_by_days,
    CAST(2021 - year(birth) - CASE WHEN 315 < month(birth) * 100 + day(birth) THEN 1 ELSE 0 END AS INTEGER)
      AS age_calendar
  FROM b
)
SELECT age_by_days, age_calendar, CAST(count(*) AS BIGINT) AS rows,
  ((age_by_days <= 18) <> (age_calendar <= 18)) OR ((age_by_days <= 45) <> (age_calendar <= 45))
  OR ((age_by_days <= 60) <> (age_calendar <= 60)) OR ((age_by_days <= 80) <> (age_calendar <= 80)) AS crosses_bound
FROM a WHERE age_by_days <> age_calendar GROUP BY 1, 2
