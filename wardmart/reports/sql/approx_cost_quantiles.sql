-- uses: fact_admissions, dim_treatments
SELECT department_id, len(costs) AS admissions,
       costs[(50 * admissions + 99) // 100] AS p50_cost,
       costs[(90 * admissions + 99) // 100] AS p90_cost,
       costs[(99 * admissions + 99) // 100] AS p99_cost
FROM (
    SELECT department_id, list(treatment_cost ORDER BY treatment_cost) AS costs
    FROM fact_admissions JOIN dim_treatments USING (treatment_id)
    GROUP BY ROLLUP (department_id)
)
WHERE costs IS NOT NULL
