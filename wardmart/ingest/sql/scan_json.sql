-- uses: landable_files, entity_fields
WITH texts AS (
    SELECT file_id, line_text AS text, false AS may_be_array
    FROM landable_files JOIN drop_lines USING (file_id)
    WHERE suffix(file_path, '.jsonl')
    UNION ALL
    SELECT file_id, string_agg(line_text, chr(10) ORDER BY line_id), true
    FROM landable_files JOIN drop_lines USING (file_id)
    WHERE suffix(file_path, '.json')
    GROUP BY file_id
), parsed AS (
    SELECT file_id, CASE WHEN NOT json_valid(text) THEN ['null'::JSON]
                         WHEN may_be_array AND json_type(text) = 'ARRAY' THEN json_extract(text, '$[*]')
                         ELSE [text::JSON] END AS items
    FROM texts
    WHERE NOT regexp_full_match(text, '[ \t\r\n]*')
), objects AS (
    SELECT file_id,
           unnest(if(len([i FOR i IN items IF json_type(i) <> 'OBJECT']) = 0, items, [NULL])) AS item
    FROM parsed
)
SELECT run_date, file_path, entity, item IS NULL AS corrupt,
       r.admission_id, r.patient_id, r.doctor_id, r.department_id, r.treatment_id,
       r.admission_date, r.discharge_date, r.readmission_flag, r.age, r.gender, r.city, r.name,
       r.specialization, r.department_name, r.treatment_name, r.treatment_cost
FROM (
    SELECT *, map(names, [json_extract_string(item, name) FOR name IN names]) AS r
    FROM objects JOIN landable_files USING (file_id) JOIN entity_fields USING (entity)
)
