-- uses: entity_fields
WITH records(entity, texts) AS (
    SELECT 'admissions', [*COLUMNS(* EXCLUDE run_date)] FROM raw_admissions
    UNION ALL SELECT 'patients', [*COLUMNS(* EXCLUDE run_date)] FROM raw_patients
    UNION ALL SELECT 'doctors', [*COLUMNS(* EXCLUDE run_date)] FROM raw_doctors
    UNION ALL SELECT 'departments', [*COLUMNS(* EXCLUDE run_date)] FROM raw_departments
    UNION ALL SELECT 'treatments', [*COLUMNS(* EXCLUDE run_date)] FROM raw_treatments
), cells AS (
    SELECT *, regexp_replace(text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS s,
           count(*) OVER (PARTITION BY entity, column_name, s) AS frequency
    FROM (
        SELECT entity, unnest(names) AS column_name, unnest(texts) AS text
        FROM records JOIN entity_fields USING (entity)
    )
)
SELECT entity, column_name, count(frequency) AS row_count,
       count(frequency) - count(text) AS null_count,
       count(*) FILTER (s = '') AS blank_count,
       count(*) FILTER (s <> '' AND s <> text) AS padded_count,
       max(length(text)) AS max_length,
       count(DISTINCT s) FILTER (s <> '') AS distinct_count,
       first(s ORDER BY frequency DESC, s) FILTER (s <> '') AS top_value,
       coalesce(max(frequency) FILTER (s <> ''), 0) AS top_count
FROM (SELECT entity, unnest(names) AS column_name FROM entity_fields)
LEFT JOIN cells USING (entity, column_name)
GROUP BY ALL
