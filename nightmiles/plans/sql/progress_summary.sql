SELECT device_id, total * pi() * 8.5 / 63360 AS total_miles,
       min(hour_utc) AS first_hour, max(hour_utc) AS last_hour,
       (epoch(last_hour) - epoch(first_hour))::BIGINT AS span_seconds
FROM device_totals LEFT JOIN week_hours USING (device_id)
GROUP BY device_id, total
