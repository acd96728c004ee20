-- Each distinct date text with its reading in each accepted form, null where that is no real date.
WITH texts AS (
    SELECT DISTINCT unnest([admission_date, discharge_date]) AS date_text FROM raw_admissions
), stripped AS (
    SELECT date_text,
           regexp_replace(date_text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS s
    FROM texts
    WHERE date_text IS NOT NULL
), readings AS (
    SELECT date_text, s AS stripped,
           CASE WHEN regexp_full_match(s, '\d{4}-\d\d?-\d\d?') THEN try_strptime(s, '%Y-%m-%d') END AS ymd_dash,
           CASE WHEN regexp_full_match(s, '\d\d?/\d\d?/\d{4}') THEN try_strptime(s, '%d/%m/%Y') END AS dmy_slash,
           CASE WHEN regexp_full_match(s, '\d\d?/\d\d?/\d{4}') THEN try_strptime(s, '%m/%d/%Y') END AS mdy_slash,
           CASE WHEN regexp_full_match(s, '\d\d?-\d\d?-\d{4}') THEN try_strptime(s, '%d-%m-%Y') END AS dmy_dash
    FROM stripped
)
SELECT date_text, stripped,
       CASE WHEN NOT contains(stripped, '0000')
            THEN coalesce(ymd_dash, dmy_slash, mdy_slash, dmy_dash)::DATE END AS parsed_date,
       CASE WHEN parsed_date IS NULL THEN NULL
            WHEN ymd_dash IS NOT NULL THEN 'ymd_dash'
            WHEN dmy_slash IS NOT NULL THEN 'dmy_slash'
            WHEN mdy_slash IS NOT NULL THEN 'mdy_slash'
            ELSE 'dmy_dash' END AS date_form,
       coalesce(parsed_date IS NOT NULL AND dmy_slash <> mdy_slash, false) AS ambiguous
FROM readings
