-- uses: clean_departments
SELECT department_id, department_name
FROM clean_departments
QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY run_date DESC, department_name) = 1
