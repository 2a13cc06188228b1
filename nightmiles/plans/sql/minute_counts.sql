SELECT device_id, minute_start,
       strftime(minute_start + INTERVAL 1 MINUTE, '%Y-%m-%dT%H:%M:%SZ') AS datetime,
       count(*) AS rotations
FROM feed_rows
WHERE weight = 1
GROUP BY ALL
