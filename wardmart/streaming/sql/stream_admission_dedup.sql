-- uses: clean_admissions
SELECT DISTINCT * EXCLUDE (readmission_flag, run_date) FROM clean_admissions
