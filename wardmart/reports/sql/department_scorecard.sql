-- uses: banded_facts, department_occupancy
WITH monthly AS (
    SELECT department_id, department_name, date_trunc('month', admission_date)::DATE AS report_month,
           count(*) AS admissions, avg(length_of_stay) AS avg_length_of_stay,
           avg(readmission_flag::INT) AS readmission_rate, sum(cost) AS total_cost
    FROM banded_facts JOIN dim_departments USING (department_id)
    GROUP BY ALL
), beds AS (
    SELECT department_id, date_trunc('month', census_date)::DATE AS report_month,
           sum(occupied_beds)::BIGINT AS bed_days
    FROM department_occupancy
    GROUP BY ALL
)
SELECT m.*, coalesce(bed_days, 0) AS bed_days, m.admissions / earlier.admissions - 1 AS yearly_growth
FROM monthly m
LEFT JOIN beds USING (department_id, report_month)
LEFT JOIN monthly earlier
  ON earlier.department_id = m.department_id
 AND earlier.report_month = m.report_month - INTERVAL 12 MONTHS
