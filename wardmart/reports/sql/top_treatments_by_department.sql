-- uses: fact_admissions, dim_treatments
SELECT department_id,
       row_number() OVER (PARTITION BY department_id ORDER BY count(*) DESC, treatment_id)
           AS treatment_rank,
       treatment_id, treatment_name, count(*) AS admissions,
       count(*) / sum(count(*)) OVER (PARTITION BY department_id) AS share,
       count(*) * treatment_cost AS total_cost
FROM fact_admissions JOIN dim_treatments USING (treatment_id)
GROUP BY department_id, treatment_id, treatment_name, treatment_cost
QUALIFY treatment_rank <= 5
