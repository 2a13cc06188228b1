SELECT device_id, strftime(minute_start, '%Y-%m-%dT%H:%M:%SZ,') || count(*) AS line,
       strftime(minute_start, '%Y-%m-%d-%H') AS hour_label, marker
FROM feed_rows
JOIN (SELECT device_id, strftime(max(ts), '%Y-%m-%d-%H') AS marker
      FROM feed_rows GROUP BY device_id)
  USING (device_id)
WHERE weight = 1
GROUP BY device_id, minute_start, marker
