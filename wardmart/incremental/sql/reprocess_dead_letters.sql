-- uses: screened_admissions
WITH lenient AS (
    SELECT date_text, coalesce(parsed_date, CASE
        WHEN regexp_full_match(stripped, '\d{4}/\d\d?/\d\d?') THEN try_strptime(stripped, '%Y/%m/%d')
        WHEN regexp_full_match(stripped, '\d\d?\.\d\d?\.\d{4}') THEN try_strptime(stripped, '%d.%m.%Y')
        WHEN regexp_full_match(stripped, '\d{8}') THEN try_strptime(stripped, '%Y%m%d')
        ELSE try_strptime(regexp_extract(stripped, '^(\d{4}-\d\d?-\d\d?)[ T]', 1), '%Y-%m-%d')
    END::DATE) AS day
    FROM date_readings
)
SELECT regexp_replace(COLUMNS('_id$'), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
       a.day AS admission_date, d.day AS discharge_date, greatest(d.day - a.day, 0) AS length_of_stay,
       coalesce(lower(readmission_flag) = 'true', false) AS readmission_flag, run_date
FROM screened_admissions s
JOIN lenient a ON a.date_text = s.admission_date
JOIN lenient d ON d.date_text = s.discharge_date
WHERE reject_reason = 'invalid_dates' AND year(a.day) > 0 AND year(d.day) > 0
