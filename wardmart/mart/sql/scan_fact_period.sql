-- uses: fact_admissions
SELECT department_id, doctor_id, count(*) AS admissions,
       count(*) FILTER (readmission_flag) AS readmissions, sum(length_of_stay)::BIGINT AS total_days
FROM fact_admissions
WHERE (SELECT max(run_date) FROM raw_admissions) - admission_date BETWEEN 0 AND 89
GROUP BY ALL
