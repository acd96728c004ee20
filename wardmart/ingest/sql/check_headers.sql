-- uses: csv_fields, entity_fields
WITH checked AS (
    SELECT run_date, file_path, list_sort([
        name FOR name IN names
        IF name <> 'readmission_flag' AND NOT list_contains(coalesce(fields, []), name)
    ]) AS missing
    FROM landable_files
    JOIN entity_fields USING (entity)
    LEFT JOIN (FROM csv_fields WHERE is_header) USING (run_date, file_path)
    WHERE suffix(file_path, '.csv')
)
SELECT run_date, file_path, entity,
       CASE WHEN missing IS NULL THEN 'SKIP' WHEN len(missing) = 0 THEN 'OK' ELSE 'FAIL' END AS status,
       coalesce(array_to_string(missing, ','), '') AS missing_columns
FROM landable_files LEFT JOIN checked USING (run_date, file_path)
