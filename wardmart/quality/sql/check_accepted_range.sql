-- uses: fact_admissions, dim_treatments
SELECT 'fact_admissions' AS model, 'length_of_stay' AS column_name, admission_id AS record_id,
       length_of_stay::DOUBLE AS bad_value
FROM fact_admissions WHERE length_of_stay < 0
UNION ALL
SELECT 'dim_treatments', 'treatment_cost', treatment_id, treatment_cost
FROM dim_treatments WHERE treatment_cost < 0
