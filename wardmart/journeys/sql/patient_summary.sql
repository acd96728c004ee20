-- uses: banded_facts
SELECT patient_id, p.age_band, city, count(admission_id) AS admissions,
       count(*) FILTER (readmission_flag) AS readmissions,
       coalesce(sum(length_of_stay), 0)::BIGINT AS total_days, coalesce(sum(cost), 0) AS total_cost,
       min(admission_date) AS first_admission, max(admission_date) AS last_admission,
       first(department_id ORDER BY visits DESC, department_id) AS main_department_id
FROM dim_patients p
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY patient_id, department_id) AS visits FROM banded_facts
) USING (patient_id)
GROUP BY ALL
