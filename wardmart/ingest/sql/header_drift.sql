-- uses: check_headers, scan_csv
SELECT *, CASE WHEN found_name IS NULL THEN 'absent'
               WHEN expected_name IS NULL THEN 'extra' ELSE 'misplaced' END AS drift_kind,
       (SELECT count(*) FROM scan_csv r WHERE r.run_date = h.run_date AND r.file_path = h.file_path)
           AS record_count
FROM (
    SELECT run_date, file_path, entity,
           unnest(generate_series(1, greatest(len(names), len(fields)))) AS field_position,
           unnest(names) AS expected_name, unnest(fields) AS found_name
    FROM csv_fields
    JOIN check_headers USING (run_date, file_path, entity)
    JOIN entity_fields USING (entity)
    WHERE is_header AND status = 'OK'
) h
WHERE expected_name IS DISTINCT FROM found_name
