-- uses: clean_admissions
WITH versions AS (
    SELECT * FROM clean_admissions
    WHERE admission_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY admission_id, run_date
        ORDER BY patient_id, doctor_id, department_id, treatment_id, admission_date, discharge_date
    ) = 1
), cells AS (
    UNPIVOT versions
    ON patient_id, doctor_id, department_id, treatment_id, admission_date::VARCHAR,
       discharge_date::VARCHAR
    INTO NAME column_name VALUE cell
), corrected AS (
    SELECT admission_id, column_name, run_date, run_date - lag(run_date) OVER by_night AS delay
    FROM cells
    WINDOW by_night AS (PARTITION BY admission_id, column_name ORDER BY run_date)
    QUALIFY cell <> lag(cell) OVER by_night
)
SELECT column_name, date_trunc('month', run_date)::DATE AS run_month,
       count(DISTINCT admission_id) AS admissions, count(*) AS corrections,
       avg(delay) AS avg_delay_days, max(delay) AS max_delay_days
FROM corrected
GROUP BY ALL
