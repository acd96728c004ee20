-- uses: csv_fields, entity_fields
SELECT run_date, file_path, entity,
       r.admission_id, r.patient_id, r.doctor_id, r.department_id, r.treatment_id,
       r.admission_date, r.discharge_date, r.readmission_flag, r.age, r.gender, r.city, r.name,
       r.specialization, r.department_name, r.treatment_name, r.treatment_cost
FROM (
    SELECT *, map(names, list_resize(fields, len(names), '')) AS r
    FROM csv_fields JOIN entity_fields USING (entity)
    WHERE NOT is_header AND line <> ''
)
