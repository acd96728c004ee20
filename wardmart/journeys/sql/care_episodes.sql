-- uses: merge_admissions
WITH stays AS (
    SELECT *, admission_date + length_of_stay::INT AS end_date FROM merge_admissions
), starts AS (
    SELECT DISTINCT patient_id, admission_date AS episode_start
    FROM stays s
    WHERE NOT EXISTS (
        SELECT 1 FROM stays earlier
        WHERE earlier.patient_id = s.patient_id
          AND earlier.admission_date < s.admission_date AND earlier.end_date >= s.admission_date
    )
)
SELECT s.patient_id, episode_start, max(end_date) AS episode_end,
       max(end_date) - episode_start AS episode_days, count(*) AS stays,
       count(DISTINCT department_id) AS departments
FROM stays s ASOF JOIN starts ON starts.patient_id = s.patient_id AND admission_date >= episode_start
GROUP BY s.patient_id, episode_start
