-- uses: master_texts
SELECT coalesce(i.stripped, '') AS doctor_id, coalesce(n.titled, '') AS name,
       coalesce(s.titled, 'General') AS specialization, run_date
FROM raw_doctors r
LEFT JOIN master_texts i ON i.text = r.doctor_id
LEFT JOIN master_texts n ON n.text = r.name
LEFT JOIN master_texts s ON s.text = r.specialization
