-- uses: dim_patients
SELECT d.*, min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM dim_patients d JOIN clean_patients USING (patient_id)
GROUP BY ALL
