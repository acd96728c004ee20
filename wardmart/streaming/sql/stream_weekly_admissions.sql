-- uses: clean_admissions
SELECT department_id, date_trunc('week', admission_date)::DATE AS week_start, count(*) AS admissions,
       sum(length_of_stay)::BIGINT AS total_days, max(run_date) AS last_run_date
FROM clean_admissions
GROUP BY ALL
