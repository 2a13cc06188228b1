SELECT device_id, minute_start, count(*) AS rotations
FROM feed_rows
WHERE weight = 1 AND is_on_time
GROUP BY ALL
