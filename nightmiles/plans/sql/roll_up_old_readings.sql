SELECT device_id, source_hour, hour_utc AS ts, 'hour' AS grain, sum(rotations)::BIGINT AS rotations,
       count(*) AS n_readings, year, month, day
FROM valid_readings WHERE year < 2024 OR year = 2024 AND month < 10
GROUP BY device_id, source_hour, hour_utc, year, month, day
UNION ALL
SELECT device_id, source_hour, ts, 'reading', rotations, 1, year, month, day
FROM valid_readings WHERE year > 2024 OR year = 2024 AND month >= 10
