-- uses: screened_admissions
SELECT run_date, count(*) AS rows_read, count(*) FILTER (reject_reason IS NULL) AS rows_valid,
       count(*) FILTER (reject_reason = 'missing_fields') AS missing_fields,
       count(*) FILTER (reject_reason = 'invalid_dates') AS invalid_dates,
       count(reject_reason) / count(*) AS reject_rate, 20 * count(reject_reason) > count(*) AS alert
FROM screened_admissions
GROUP BY run_date
