-- uses: clean_patients
WITH nightly AS (
    SELECT * FROM clean_patients
    QUALIFY row_number() OVER (PARTITION BY patient_id, run_date ORDER BY age, gender, city) = 1
), starts AS (
    SELECT * FROM nightly
    QUALIFY (age, gender, city)
        IS DISTINCT FROM lag((age, gender, city)) OVER (PARTITION BY patient_id ORDER BY run_date)
)
SELECT patient_id, row_number() OVER by_night AS version_number, age, gender, city,
       run_date AS valid_from, lead(run_date) OVER by_night AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW by_night AS (PARTITION BY patient_id ORDER BY run_date)
