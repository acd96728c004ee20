-- uses: fact_admissions, dim_doctors
SELECT doctor_id, name, specialization, count(admission_id) AS admissions,
       count(DISTINCT patient_id) AS distinct_patients,
       coalesce(sum(length_of_stay), 0)::BIGINT AS total_days
FROM dim_doctors LEFT JOIN fact_admissions USING (doctor_id)
GROUP BY ALL
