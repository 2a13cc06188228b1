SELECT device_id, ts, night, sum(rotations)::BIGINT AS rotations,
       (sum(sum(rotations)) OVER (PARTITION BY device_id ORDER BY ts))::BIGINT AS through
FROM valid_readings
GROUP BY device_id, ts, night
