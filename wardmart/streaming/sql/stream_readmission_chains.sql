-- uses: stay_order
SELECT patient_id, min(admission_date) AS chain_start, max(admission_date) AS chain_end,
       count(*) AS admissions, sum(length_of_stay)::BIGINT AS total_days
FROM (
    SELECT *,
           count(*) FILTER (gap_days > 30) OVER (PARTITION BY patient_id ORDER BY stay_number) AS breaks
    FROM stay_order
)
GROUP BY patient_id, breaks
HAVING count(*) >= 2
