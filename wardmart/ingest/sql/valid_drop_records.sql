-- The CSV and JSON records of all drops that pass validation.
-- uses: scan_csv, scan_json, validate_drops
SELECT *
FROM (FROM scan_csv UNION ALL BY NAME FROM scan_json WHERE NOT corrupt)
WHERE run_date IN (SELECT run_date FROM validate_drops WHERE passed)
