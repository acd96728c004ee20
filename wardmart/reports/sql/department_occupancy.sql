-- uses: bed_nights, dim_departments
SELECT department_id, department_name, census_date, count(*) AS occupied_beds
FROM bed_nights JOIN dim_departments USING (department_id)
GROUP BY ALL
