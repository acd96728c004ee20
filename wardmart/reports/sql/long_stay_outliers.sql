-- uses: fact_admissions
WITH quartiles AS (
    SELECT treatment_id,
           list(length_of_stay ORDER BY length_of_stay)[(count(*) + 3) // 4] AS q1,
           list(length_of_stay ORDER BY length_of_stay)[(3 * count(*) + 3) // 4] AS q3
    FROM fact_admissions
    GROUP BY 1
)
SELECT admission_id, treatment_id, admission_date, length_of_stay,
       (q3 + 1.5 * (q3 - q1))::DOUBLE AS trim_point, length_of_stay - trim_point AS excess_days
FROM fact_admissions JOIN quartiles USING (treatment_id)
WHERE length_of_stay > trim_point
