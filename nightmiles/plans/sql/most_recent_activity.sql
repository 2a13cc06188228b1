SELECT device_id, max(ts) AS most_recent_activity
FROM valid_readings
WHERE year = 2024 AND month >= 10
GROUP BY ALL
