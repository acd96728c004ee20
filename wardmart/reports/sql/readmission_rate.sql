-- uses: fact_admissions
SELECT date_trunc('month', admission_date)::DATE AS admission_month, count(*) AS admissions,
       count(*) FILTER (readmission_flag) AS readmissions,
       readmissions / admissions AS readmission_rate
FROM fact_admissions
GROUP BY 1
