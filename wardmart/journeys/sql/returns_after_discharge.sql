-- uses: returned_stays
SELECT department_id, date_trunc('month', end_date)::DATE AS end_month, count(*) AS discharges,
       count(*) FILTER (returned) AS returned_stays, avg(returned::INT) AS return_rate
FROM returned_stays
GROUP BY ALL
