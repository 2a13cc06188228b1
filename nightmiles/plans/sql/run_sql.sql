SELECT year, month, count(*) AS n_readings, count(DISTINCT device_id) AS n_devices,
       sum(rotations)::BIGINT AS total,
       strftime(min(ts), '%Y-%m-%dT%H:%M:%S.%gZ') AS first_activity,
       strftime(max(ts), '%Y-%m-%dT%H:%M:%S.%gZ') AS last_activity
FROM valid_readings
GROUP BY year, month
