-- uses: master_texts
SELECT coalesce(i.stripped, '') AS department_id, coalesce(n.titled, '') AS department_name, run_date
FROM raw_departments r
LEFT JOIN master_texts i ON i.text = r.department_id
LEFT JOIN master_texts n ON n.text = r.department_name
