-- uses: fact_admissions
SELECT DISTINCT department_id, admission_date AS report_date, count(*) OVER recent AS admissions,
       count(*) FILTER (readmission_flag) OVER recent AS readmissions,
       readmissions / admissions AS readmission_rate
FROM fact_admissions
WINDOW recent AS (
    PARTITION BY department_id ORDER BY admission_date
    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
)
