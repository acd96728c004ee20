-- uses: clean_doctors
SELECT doctor_id, name, specialization
FROM clean_doctors
QUALIFY row_number() OVER (PARTITION BY doctor_id ORDER BY run_date DESC, name, specialization) = 1
