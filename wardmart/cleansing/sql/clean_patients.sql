-- uses: master_texts
SELECT coalesce(i.stripped, '') AS patient_id,
       coalesce(CASE WHEN regexp_full_match(a.stripped, '[+-]?\d+') THEN try_cast(a.stripped AS BIGINT) END, 0) AS age,
       coalesce(g.capitalized, 'Unknown') AS gender,
       coalesce(c.titled, 'Unknown') AS city,
       run_date
FROM raw_patients r
LEFT JOIN master_texts i ON i.text = r.patient_id
LEFT JOIN master_texts a ON a.text = r.age
LEFT JOIN master_texts g ON g.text = r.gender
LEFT JOIN master_texts c ON c.text = r.city
