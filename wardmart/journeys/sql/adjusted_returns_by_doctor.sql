-- uses: returned_stays, dim_patients, dim_doctors
SELECT doctor_id, count(*) AS stays, count(*) FILTER (returned) AS observed_returns,
       sum(group_rate) AS expected_returns,
       observed_returns / nullif(expected_returns, 0) AS return_ratio
FROM (
    SELECT doctor_id, returned,
           avg(returned::INT) OVER (PARTITION BY treatment_id, age_band) AS group_rate
    FROM returned_stays LEFT JOIN dim_patients USING (patient_id)
)
JOIN dim_doctors USING (doctor_id)
GROUP BY doctor_id
