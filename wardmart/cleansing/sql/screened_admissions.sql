-- Raw admissions with their parsed dates and, if they are invalid, the reason.
-- uses: date_readings
SELECT r.*, a.parsed_date AS admitted, d.parsed_date AS discharged,
       a.stripped AS admitted_text, d.stripped AS discharged_text,
       a.ambiguous OR d.ambiguous AS ambiguous,
       concat_ws(',',
           CASE WHEN admission_id IS NULL THEN 'admission_id' END,
           CASE WHEN patient_id IS NULL THEN 'patient_id' END,
           CASE WHEN doctor_id IS NULL THEN 'doctor_id' END,
           CASE WHEN department_id IS NULL THEN 'department_id' END,
           CASE WHEN treatment_id IS NULL THEN 'treatment_id' END,
           CASE WHEN admission_date IS NULL THEN 'admission_date' END,
           CASE WHEN discharge_date IS NULL THEN 'discharge_date' END) AS missing_fields,
       CASE WHEN missing_fields <> '' THEN 'missing_fields'
            WHEN admitted IS NULL OR discharged IS NULL THEN 'invalid_dates' END AS reject_reason
FROM raw_admissions r
LEFT JOIN date_readings a ON a.date_text = r.admission_date
LEFT JOIN date_readings d ON d.date_text = r.discharge_date
