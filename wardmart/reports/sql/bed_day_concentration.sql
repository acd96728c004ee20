-- uses: fact_admissions
WITH placed AS (
    SELECT days,
           1 + 100 * (row_number() OVER (ORDER BY days DESC, patient_id) - 1) // count(*) OVER ()
               AS percentile_group
    FROM (SELECT patient_id, sum(length_of_stay)::BIGINT AS days FROM fact_admissions GROUP BY 1)
)
SELECT percentile_group, count(*) AS patients, sum(days)::BIGINT AS total_days, min(days) AS min_days,
       sum(sum(days)) OVER (ORDER BY percentile_group) / nullif(sum(sum(days)) OVER (), 0)
           AS cumulative_share
FROM placed
GROUP BY 1
