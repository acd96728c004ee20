-- Readmissions that take a patient from one known doctor to another.
-- uses: stay_order, dim_doctors
SELECT patient_id, prev_doctor_id AS giver, doctor_id AS taker
FROM stay_order
WHERE gap_days <= 30 AND giver <> taker
  AND giver IN (SELECT doctor_id FROM dim_doctors) AND taker IN (SELECT doctor_id FROM dim_doctors)
