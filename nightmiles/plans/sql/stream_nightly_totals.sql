SELECT device_id, night, sum(rotations)::BIGINT AS rotations, count(*) AS n_readings,
       max(ts) AS last_ts
FROM valid_readings
GROUP BY device_id, night
