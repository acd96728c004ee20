-- uses: merge_admissions
SELECT date_trunc('month', discharge_date)::DATE AS discharge_month, count(*) AS stays,
       count(*) FILTER (lag < 0) AS early,
       count(*) FILTER (lag BETWEEN 0 AND 1) AS within_1,
       count(*) FILTER (lag BETWEEN 0 AND 7) AS within_7,
       count(*) FILTER (lag BETWEEN 0 AND 30) AS within_30,
       list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS median_lag,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag,
       max(lag) AS max_lag
FROM (SELECT *, first_run_date - discharge_date AS lag FROM merge_admissions)
GROUP BY 1
