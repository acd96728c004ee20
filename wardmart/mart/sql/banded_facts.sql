-- Facts with their bands and cost, as reports show them where a dimension lacks the id.
-- uses: fact_admissions, dim_patients, dim_treatments
SELECT f.*, coalesce(age_band, 'Unmatched') AS age_band,
       coalesce(cost_band, 'Unmatched') AS cost_band, coalesce(treatment_cost, 0) AS cost
FROM fact_admissions f
LEFT JOIN dim_patients USING (patient_id)
LEFT JOIN dim_treatments USING (treatment_id)
