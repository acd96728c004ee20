WITH nights AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM raw_admissions
), compared AS (
    SELECT run_date, count(r.run_date) AS rows_read,
           median(count(r.run_date)) OVER (
               PARTITION BY dayofweek(run_date) ORDER BY run_date
               ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
           ) AS usual_rows
    FROM nights LEFT JOIN raw_admissions r USING (run_date)
    GROUP BY run_date
)
SELECT *, (abs(rows_read - usual_rows) > greatest(4 * sqrt(usual_rows + 1), usual_rows / 4)) IS TRUE
              AS alert
FROM compared
