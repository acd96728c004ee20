-- uses: fact_admissions, dim_treatments
WITH received AS (
    SELECT *, count(*) OVER (PARTITION BY treatment_id) AS patients
    FROM (
        SELECT DISTINCT patient_id, treatment_id
        FROM fact_admissions JOIN dim_treatments USING (treatment_id)
    )
)
SELECT a.treatment_id AS treatment_a, b.treatment_id AS treatment_b, count(*) AS patients_both,
       a.patients AS patients_a, b.patients AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM received) / (a.patients * b.patients) AS lift
FROM received a JOIN received b ON a.patient_id = b.patient_id AND a.treatment_id < b.treatment_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
