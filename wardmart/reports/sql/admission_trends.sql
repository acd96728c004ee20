-- uses: readmission_rate
SELECT admission_month, admissions,
       rank() OVER (PARTITION BY year(admission_month) ORDER BY admissions DESC) AS peak_rank,
       avg(admissions) OVER (PARTITION BY month(admission_month)) / avg(admissions) OVER ()
           AS seasonal_index
FROM readmission_rate
