-- uses: clean_admissions
SELECT department_id, census_date, count(*) FILTER (beds = 1) AS admitted,
       count(*) FILTER (beds = -1) AS discharged,
       (sum(sum(beds)) OVER (PARTITION BY department_id ORDER BY census_date))::BIGINT AS occupied_beds
FROM (
    SELECT department_id, unnest([admission_date, discharge_date]) AS census_date,
           unnest([1, -1]) AS beds
    FROM clean_admissions
    WHERE length_of_stay > 0
)
GROUP BY department_id, census_date
