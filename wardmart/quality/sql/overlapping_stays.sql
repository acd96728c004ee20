-- uses: merge_admissions
SELECT s.admission_id, s.patient_id, s.admission_date, s.discharge_date, count(*) AS overlap_count
FROM merge_admissions s
JOIN merge_admissions other
  ON other.patient_id = s.patient_id AND other.admission_id <> s.admission_id
 AND greatest(s.admission_date, other.admission_date) < least(s.discharge_date, other.discharge_date)
GROUP BY ALL
