-- uses: bed_nights, dim_doctors
SELECT doctor_id, coalesce(max(caseload), 0) AS peak_caseload,
       first(census_date ORDER BY caseload DESC, census_date) AS peak_date,
       count(census_date) AS busy_days
FROM dim_doctors
LEFT JOIN (SELECT doctor_id, census_date, count(*) AS caseload FROM bed_nights GROUP BY ALL)
    USING (doctor_id)
GROUP BY ALL
