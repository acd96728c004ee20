-- The data files at the top level of their drop, with their entity.
SELECT *, [
    name FOR name IN ['admissions', 'patients', 'doctors', 'departments', 'treatments']
    IF contains(lower(file_path), name)
][1] AS entity
FROM drop_files
WHERE regexp_full_match(file_path, '[^/]+\.(csv|json|jsonl)')
