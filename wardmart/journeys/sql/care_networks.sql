-- uses: handovers
WITH RECURSIVE links AS (
    SELECT doctor_id, neighbour
    FROM (
        SELECT patient_id, unnest([giver, taker]) AS doctor_id, unnest([taker, giver]) AS neighbour
        FROM handovers
    )
    GROUP BY ALL
    HAVING count(DISTINCT patient_id) >= 2
), reached(origin, doctor_id) AS (
    SELECT doctor_id, doctor_id FROM dim_doctors
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (doctor_id) WHERE origin < neighbour
)
SELECT doctor_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_size,
       (SELECT count(*) FROM links WHERE links.doctor_id = members.doctor_id) AS linked_doctors
FROM (SELECT doctor_id, min(origin) AS network_id FROM reached GROUP BY 1) members
