-- uses: banded_facts
SELECT department_id, age_band, len(days) AS admissions,
       days[(25 * admissions + 99) // 100] AS p25_days,
       days[(50 * admissions + 99) // 100] AS p50_days,
       days[(75 * admissions + 99) // 100] AS p75_days,
       days[(90 * admissions + 99) // 100] AS p90_days,
       days[(99 * admissions + 99) // 100] AS p99_days,
       days[-1] AS max_days
FROM (
    SELECT department_id, age_band, list(length_of_stay ORDER BY length_of_stay) AS days
    FROM banded_facts
    GROUP BY ALL
)
