-- records: valid_drop_records
-- uses: merge_admissions
SELECT m.*, count(DISTINCT c.run_date) AS drop_count
FROM merge_admissions m JOIN clean_admissions c USING (admission_id)
GROUP BY ALL
