SELECT device_id,
       sum(rotations)::BIGINT AS total,
       (sum(rotations) FILTER (ts < '2024-10-29'))::BIGINT AS prior_rotations
FROM valid_readings
GROUP BY ALL
