-- uses: stay_order
SELECT patient_id, stay_number, admission_id, admission_date, prev_admission_date, gap_days
FROM stay_order
