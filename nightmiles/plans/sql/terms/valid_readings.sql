SELECT device_id, ts, rotations::BIGINT AS rotations, source_hour, year, month, day,
       date_trunc('hour', ts) AS hour_utc,
       (ts + INTERVAL 8 HOUR)::DATE AS night
FROM parsed_readings
WHERE ts IS NOT NULL AND rotations >= 1
