-- uses: check_headers
SELECT run_date, count(status) AS file_count, count(*) FILTER (status = 'OK') AS ok_files,
       count(*) FILTER (status = 'FAIL') AS failed_files,
       count(*) FILTER (status = 'SKIP') AS skipped_files,
       file_count >= 1 AND failed_files = 0 AS passed
FROM drop_files LEFT JOIN check_headers USING (run_date, file_path)
GROUP BY run_date
