-- uses: merge_admissions, dim_patients
WITH followed AS (
    SELECT coalesce(age_band, 'Unmatched') AS band, admission_date,
           lead(admission_date) OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id)
               AS next_admission
    FROM merge_admissions LEFT JOIN dim_patients USING (patient_id)
    WHERE admission_date <= (SELECT max(run_date) FROM raw_admissions)
), times AS (
    SELECT *, coalesce(next_admission, (SELECT max(run_date) FROM raw_admissions)) - admission_date
                  AS gap_days
    FROM followed
), counted AS (
    SELECT DISTINCT band AS age_band, gap_days,
           count(*) OVER (PARTITION BY band ORDER BY gap_days DESC) AS at_risk,
           count(next_admission) OVER (PARTITION BY band, gap_days) AS event_count
    FROM times
)
SELECT *, product(1 - event_count / at_risk) OVER (PARTITION BY age_band ORDER BY gap_days) AS survival
FROM counted
WHERE event_count > 0
