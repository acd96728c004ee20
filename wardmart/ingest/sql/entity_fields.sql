-- Each entity's fields in file order.
SELECT * FROM (
    VALUES ('admissions', ['admission_id', 'patient_id', 'doctor_id', 'department_id', 'treatment_id',
                           'admission_date', 'discharge_date', 'readmission_flag']),
           ('patients', ['patient_id', 'age', 'gender', 'city']),
           ('doctors', ['doctor_id', 'name', 'specialization']),
           ('departments', ['department_id', 'department_name']),
           ('treatments', ['treatment_id', 'treatment_name', 'treatment_cost'])
) AS layouts(entity, names)
