-- uses: landable_files
WITH sizes AS (
    SELECT file_id, count(line_id) AS lines, coalesce(sum(strlen(line_text) + 1), 0) AS bytes
    FROM landable_files LEFT JOIN drop_lines USING (file_id)
    GROUP BY ALL
)
SELECT run_date, count(lines) AS total, count(lines) AS success, 0::BIGINT AS failed,
       count(lines) AS archived, count(*) - count(lines) AS ignored,
       coalesce(sum(lines), 0)::BIGINT AS line_count, coalesce(sum(bytes), 0)::BIGINT AS byte_count
FROM drop_files LEFT JOIN sizes USING (file_id)
GROUP BY run_date
