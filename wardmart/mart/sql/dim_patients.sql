-- uses: clean_patients
SELECT patient_id, age, gender, city,
       -- The age bands with their exclusive upper limits.
       CASE WHEN age < 18 THEN 'Paediatric' WHEN age < 40 THEN 'Young Adult'
            WHEN age < 60 THEN 'Middle-Aged' ELSE 'Senior' END AS age_band
FROM clean_patients
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY run_date DESC, age, gender, city) = 1
