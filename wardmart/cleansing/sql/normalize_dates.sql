-- uses: date_readings
SELECT date_text, parsed_date, date_form, ambiguous, count(*) AS occurrences
FROM (SELECT unnest([admission_date, discharge_date]) AS date_text FROM raw_admissions)
JOIN date_readings USING (date_text)
GROUP BY ALL
