SELECT device_id, hour_utc, len(list_distinct(minutes))::INTEGER AS active_minutes,
       len(minutes) AS rotations,
       [len([m FOR m IN minutes IF m = slot]) FOR slot IN range(60)] AS minute_rotations
FROM (
  SELECT device_id, hour_utc, list(minute(ts)) FILTER (weight = 1) AS minutes
  FROM feed_rows
  WHERE is_on_time
  GROUP BY device_id, hour_utc
  QUALIFY hour_utc < max(hour_utc) OVER (PARTITION BY device_id)
)
WHERE len(minutes) > 0
