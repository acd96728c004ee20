-- uses: stay_order
SELECT patient_id, admission_date,
       max(prev_admission_date) FILTER (gap_days > 0) AS prev_admission_date,
       count(*) AS admissions, count(*) FILTER (gap_days <= 30) AS readmissions
FROM stay_order
GROUP BY patient_id, admission_date
HAVING readmissions > 0
