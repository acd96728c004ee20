-- uses: clean_treatments
SELECT treatment_id, treatment_name, treatment_cost,
       -- The cost bands with their exclusive upper limits.
       CASE WHEN treatment_cost < 5000 THEN 'Low' WHEN treatment_cost < 20000 THEN 'Medium'
            WHEN treatment_cost < 50000 THEN 'High' ELSE 'Critical' END AS cost_band
FROM clean_treatments
QUALIFY row_number() OVER (
    PARTITION BY treatment_id ORDER BY run_date DESC, treatment_name, treatment_cost
) = 1
