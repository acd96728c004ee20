-- uses: stay_order
SELECT department_id, count(*) AS admissions,
       count(*) FILTER (readmission_flag AND computed) AS both_true,
       count(*) FILTER (readmission_flag AND NOT computed) AS source_only,
       count(*) FILTER (NOT readmission_flag AND computed) AS computed_only,
       count(*) FILTER (NOT readmission_flag AND NOT computed) AS both_false,
       count(*) FILTER (readmission_flag = computed) / count(*) AS agreement
FROM (SELECT *, coalesce(gap_days <= 30, false) AS computed FROM stay_order)
GROUP BY ALL
