SELECT device_id, hour_utc,
       strftime(hour_utc, '%Y-%m-%dT%H:%M:%S.%gZ') AS datetime_hour,
       timezone('America/New_York', hour_utc) AS local_hour,
       sum(rotations)::BIGINT AS sum_rotations,
       (sum(sum(rotations)) OVER (PARTITION BY device_id ORDER BY hour_utc))::BIGINT
         AS cumsum_rotations
FROM valid_readings
WHERE year >= 2023 AND ts >= '2024-10-29'
GROUP BY device_id, hour_utc
