-- uses: dim_patients
SELECT gender, count(*) AS patients
FROM dim_patients
WHERE gender NOT IN ('Male', 'Female', 'Other', 'Unknown')
GROUP BY ALL
