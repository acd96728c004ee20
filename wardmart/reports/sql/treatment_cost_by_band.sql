-- uses: fact_admissions, dim_treatments
SELECT cost_band, count(*) AS admissions, sum(treatment_cost) AS total_cost,
       avg(treatment_cost) AS avg_cost
FROM fact_admissions JOIN dim_treatments USING (treatment_id)
GROUP BY ALL
