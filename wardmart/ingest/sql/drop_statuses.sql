-- What a load makes of each drop.
-- uses: validate_drops
SELECT run_date, CASE WHEN NOT passed THEN 'invalid'
                      WHEN count(*) FILTER (file_path = entity || '.csv') < 5 THEN 'incomplete'
                      ELSE 'loaded' END AS status
FROM validate_drops LEFT JOIN landable_files USING (run_date)
GROUP BY run_date, passed
