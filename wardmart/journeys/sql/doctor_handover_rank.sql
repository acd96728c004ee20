-- uses: handovers
WITH RECURSIVE doctors AS (
    SELECT doctor_id, count(*) OVER () AS n,
           (SELECT count(*) FROM handovers WHERE taker = doctor_id) AS handovers_in,
           (SELECT count(*) FROM handovers WHERE giver = doctor_id) AS handovers_out
    FROM dim_doctors
), scores AS (
    SELECT *, 0 AS iteration, 1 / n AS score FROM doctors
    UNION ALL
    SELECT doctor_id, n, handovers_in, handovers_out, iteration + 1,
           0.15 / n + 0.85 * (
               coalesce(received, 0) + sum(if(handovers_out = 0, score, 0)) OVER () / n
           )
    FROM scores
    LEFT JOIN (
        SELECT taker, sum(score / handovers_out) AS received
        FROM scores JOIN handovers ON giver = doctor_id
        GROUP BY 1
    ) ON taker = doctor_id
    WHERE iteration < 20
)
SELECT doctor_id, handovers_in, handovers_out, score FROM scores WHERE iteration = 20
