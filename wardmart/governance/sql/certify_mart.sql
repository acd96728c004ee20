-- uses: flagged_stays, dim_patients, dim_doctors, dim_departments, dim_treatments
WITH masters AS (
    SELECT 'dim_patients' AS model, patient_id AS record_id,
           if(gender IN ('Male', 'Female', 'Other', 'Unknown'), '', 'gender') AS failed_columns
    FROM dim_patients
    UNION ALL SELECT 'dim_doctors', doctor_id, '' FROM dim_doctors
    UNION ALL SELECT 'dim_departments', department_id, '' FROM dim_departments
    UNION ALL SELECT 'dim_treatments', treatment_id, if(treatment_cost < 0, 'treatment_cost', '')
    FROM dim_treatments
), passed AS (
    SELECT model || ' ' || record_id FROM masters WHERE failed_columns = ''
), stays AS (
    SELECT 'fact_admissions' AS model, admission_id AS record_id, readmission_flag,
           concat_ws(',',
               if(('dim_departments ' || department_id) IN (FROM passed), NULL, 'department_id'),
               if(('dim_doctors ' || doctor_id) IN (FROM passed), NULL, 'doctor_id'),
               if(('dim_patients ' || patient_id) IN (FROM passed), NULL, 'patient_id'),
               if(('dim_treatments ' || treatment_id) IN (FROM passed), NULL, 'treatment_id')
           ) AS failed_columns
    FROM flagged_stays
)
SELECT model, record_id, failed_columns = '' AS published, failed_columns, readmission_flag
FROM (FROM masters UNION ALL BY NAME FROM stays)
