-- Stays with their end, and whether the patient was admitted again 1 to 30 days after it.
-- uses: merge_admissions
SELECT *, EXISTS (
    SELECT 1 FROM merge_admissions later
    WHERE later.patient_id = s.patient_id AND later.admission_date - s.end_date BETWEEN 1 AND 30
) AS returned
FROM (SELECT *, admission_date + length_of_stay::INT AS end_date FROM merge_admissions) s
