-- uses: banded_facts
SELECT year(admission_date) AS admission_year, department_id, age_band, cost_band,
       count(*) AS admissions, count(DISTINCT patient_id) AS distinct_patients,
       count(*) FILTER (readmission_flag) AS readmissions,
       sum(length_of_stay)::BIGINT AS total_days, sum(cost) AS total_cost
FROM banded_facts
GROUP BY CUBE (admission_year, department_id, age_band, cost_band)
HAVING count(*) > 0
