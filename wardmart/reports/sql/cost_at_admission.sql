-- uses: fact_admissions, dim_treatments
WITH prices AS (
    SELECT treatment_id, run_date AS price_date,
           first(treatment_cost ORDER BY treatment_name, treatment_cost) AS cost_then
    FROM clean_treatments
    GROUP BY ALL
)
SELECT admission_id, f.treatment_id, admission_date, price_date, cost_then, treatment_cost AS cost_now
FROM fact_admissions f
ASOF LEFT JOIN prices p ON p.treatment_id = f.treatment_id AND admission_date >= price_date
LEFT JOIN dim_treatments t ON t.treatment_id = f.treatment_id
