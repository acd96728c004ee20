-- uses: fact_admissions, dim_departments
SELECT department_id, department_name, count(*) AS admissions,
       sum(length_of_stay)::BIGINT AS total_days, avg(length_of_stay) AS avg_length_of_stay
FROM fact_admissions JOIN dim_departments USING (department_id)
GROUP BY ALL
