-- uses: clean_admissions
WITH cutoffs AS (
    SELECT as_of_date, lead(as_of_date) OVER (ORDER BY as_of_date) AS next_cutoff
    FROM (SELECT DISTINCT last_day(run_date) AS as_of_date FROM raw_admissions)
), known AS (
    SELECT * FROM cutoffs JOIN clean_admissions ON run_date <= as_of_date
    WHERE admission_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, admission_id
        ORDER BY run_date DESC, patient_id, doctor_id, department_id, treatment_id, admission_date,
                 discharge_date
    ) = 1
), figures AS (
    SELECT as_of_date, next_cutoff, date_trunc('month', admission_date)::DATE AS admission_month,
           count(*) AS a, count(*) FILTER (gap <= 30) AS r, sum(length_of_stay)::BIGINT AS d
    FROM (
        SELECT *, admission_date - lag(admission_date) OVER (
            PARTITION BY as_of_date, patient_id ORDER BY admission_date
        ) AS gap
        FROM known
    )
    GROUP BY ALL
)
SELECT as_of_date, admission_month, coalesce(now.a, 0) AS admissions,
       coalesce(now.r, 0) AS readmissions, coalesce(now.d, 0) AS total_days,
       admissions - coalesce(earlier.a, 0) AS admissions_change,
       readmissions - coalesce(earlier.r, 0) AS readmissions_change,
       total_days - coalesce(earlier.d, 0) AS days_change
FROM figures now
FULL JOIN (SELECT * REPLACE (next_cutoff AS as_of_date) FROM figures WHERE next_cutoff IS NOT NULL)
    earlier USING (as_of_date, admission_month)
