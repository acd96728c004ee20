-- uses: screened_admissions, master_texts
WITH valid AS (
    SELECT * FROM screened_admissions WHERE reject_reason IS NULL
), hits(rule_name, run_date) AS (
    SELECT 'age_zeroed', run_date FROM raw_patients LEFT JOIN master_texts ON text = age
    WHERE (regexp_full_match(stripped, '[+-]?\d+') AND try_cast(stripped AS BIGINT) IS NOT NULL) IS NOT TRUE
    UNION ALL
    SELECT 'cost_zeroed', run_date FROM raw_treatments LEFT JOIN master_texts ON text = treatment_cost
    WHERE (regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           AND isfinite(try_cast(stripped AS DOUBLE))) IS NOT TRUE
    UNION ALL SELECT 'gender_defaulted', run_date FROM raw_patients WHERE gender IS NULL
    UNION ALL SELECT 'city_defaulted', run_date FROM raw_patients WHERE city IS NULL
    UNION ALL SELECT 'specialization_defaulted', run_date FROM raw_doctors WHERE specialization IS NULL
    UNION ALL SELECT 'stay_floored', run_date FROM valid WHERE discharged < admitted
    UNION ALL SELECT 'date_ambiguous', run_date FROM valid WHERE ambiguous
    UNION ALL SELECT 'flag_unrecognized', run_date FROM valid
    WHERE (lower(readmission_flag) IN ('true', 'false')) IS NOT TRUE
)
SELECT rule_name, date_trunc('month', run_date)::DATE AS run_month, count(*) AS affected_rows
FROM hits
GROUP BY ALL
