-- Every line of the CSV files that have an entity, split into fields.
-- uses: landable_files
SELECT run_date, file_path, entity, line, is_header, [
    if(field[1] = '"',
       replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
           || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
       field)
    FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
] AS fields
FROM (
    SELECT *, regexp_replace(line_text, '\r$', '') AS line,
           line_id = min(line_id) OVER (PARTITION BY file_id) AS is_header
    FROM landable_files JOIN drop_lines USING (file_id)
    WHERE entity IS NOT NULL AND suffix(file_path, '.csv')
)
