SELECT device_id, hour_utc, sum(rotations)::BIGINT AS rotations
FROM valid_readings
GROUP BY ALL
