SELECT device_id, sum(rotations)::BIGINT AS value, night AS day
FROM valid_readings
WHERE year >= 2023
GROUP BY device_id, night
