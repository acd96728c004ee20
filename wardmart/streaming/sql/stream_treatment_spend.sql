-- uses: banded_facts
SELECT date_trunc('month', admission_date)::DATE AS admission_month, age_band, cost_band,
       count(*) AS admissions, sum(cost) AS total_cost
FROM banded_facts
GROUP BY ALL
