-- One row per fact and day on which it occupies a bed.
-- uses: fact_admissions
SELECT department_id, doctor_id, admission_date + unnest(range(length_of_stay))::INT AS census_date
FROM fact_admissions
