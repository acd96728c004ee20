-- uses: master_texts
SELECT coalesce(i.stripped, '') AS treatment_id, coalesce(n.titled, '') AS treatment_name,
       CASE WHEN regexp_full_match(c.stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(c.stripped AS DOUBLE))
            THEN try_cast(c.stripped AS DOUBLE) ELSE 0 END AS treatment_cost,
       run_date
FROM raw_treatments r
LEFT JOIN master_texts i ON i.text = r.treatment_id
LEFT JOIN master_texts n ON n.text = r.treatment_name
LEFT JOIN master_texts c ON c.text = r.treatment_cost
