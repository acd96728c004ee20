-- uses: screened_admissions
WITH records AS (
    SELECT regexp_replace(
               COLUMNS('_id$'), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
           ),
           admitted, discharged, discharged_text, missing_fields, run_date
    FROM screened_admissions
)
SELECT admission_id, patient_id, department_id, admitted AS admission_date, run_date,
       (SELECT max(run_date) FROM raw_admissions) - admitted AS days_in
FROM records ANTI JOIN (FROM records WHERE discharged IS NOT NULL) USING (admission_id)
WHERE admission_id <> '' AND missing_fields = '' AND admitted IS NOT NULL AND discharged_text = ''
QUALIFY row_number() OVER (
    PARTITION BY admission_id ORDER BY run_date DESC, patient_id, department_id, admitted
) = 1
