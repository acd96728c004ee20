-- uses: stay_order
SELECT prev_department_id AS from_department_id, department_id AS to_department_id,
       count(*) AS readmissions, count(DISTINCT patient_id) AS distinct_patients,
       avg(gap_days) AS avg_gap_days,
       count(*) / sum(count(*)) OVER (PARTITION BY prev_department_id) AS share
FROM stay_order
WHERE gap_days <= 30
GROUP BY prev_department_id, department_id
