-- uses: dead_letter, clean_admissions
WITH rejected AS (
    SELECT regexp_replace(admission_id, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS id,
           count(*) AS rejects, min(run_date) AS first_rejected, max(run_date) AS last_rejected
    FROM dead_letter
    GROUP BY 1
), followed AS (
    SELECT rejected.*, count(run_date) AS valid_rows,
           min(run_date) FILTER (run_date >= first_rejected) AS recovered_on
    FROM rejected LEFT JOIN clean_admissions ON admission_id = id
    WHERE id <> ''
    GROUP BY ALL
)
SELECT id AS admission_id, rejects, first_rejected, last_rejected, recovered_on,
       CASE WHEN recovered_on IS NOT NULL THEN 'recovered'
            WHEN valid_rows > 0 THEN 'loaded_earlier' ELSE 'open' END AS status,
       CASE status WHEN 'recovered' THEN recovered_on
                   WHEN 'open' THEN (SELECT max(run_date) FROM raw_admissions)
       END - first_rejected AS days_open
FROM followed
