-- uses: stay_order
WITH RECURSIVE openers AS (
    SELECT patient_id, 1::BIGINT AS index_number, admission_date AS index_date
    FROM stay_order
    WHERE stay_number = 1
    UNION ALL
    SELECT patient_id, index_number + 1, admission_date
    FROM openers JOIN stay_order USING (patient_id)
    WHERE admission_date > index_date + 30 AND prev_admission_date <= index_date + 30
)
SELECT patient_id, index_number, first(admission_id ORDER BY stay_number) AS admission_id, index_date,
       count(*) - 1 AS readmissions, sum(length_of_stay)::BIGINT AS total_days
FROM openers JOIN stay_order USING (patient_id)
WHERE admission_date - index_date BETWEEN 0 AND 30
GROUP BY ALL
