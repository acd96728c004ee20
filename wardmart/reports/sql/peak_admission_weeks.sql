-- uses: fact_admissions
SELECT *
FROM (
    SELECT department_id, year(admission_date) AS admission_year,
           admission_date - 6 AS window_start, admission_date AS window_end,
           count(*) OVER (
               PARTITION BY department_id ORDER BY admission_date
               RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
           ) AS admissions
    FROM fact_admissions
)
QUALIFY row_number() OVER (
    PARTITION BY department_id, admission_year ORDER BY admissions DESC, window_end
) = 1
