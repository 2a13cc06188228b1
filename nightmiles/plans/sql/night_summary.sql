SELECT device_id, night, min(ts) AS first_ts, max(ts) AS last_ts,
       min(ts) FILTER (2 * so_far >= whole) AS halfway_ts,
       whole::BIGINT AS rotations,
       count(DISTINCT date_trunc('minute', ts)) AS active_minutes,
       60 * whole * pi() * 8.5 / 63360 / active_minutes AS mean_mph,
       60 * max(in_minute) * pi() * 8.5 / 63360 AS top_mph
FROM (
  SELECT device_id, night, ts,
         sum(rotations) OVER (PARTITION BY device_id, night ORDER BY ts) AS so_far,
         sum(rotations) OVER (PARTITION BY device_id, night) AS whole,
         sum(rotations) OVER (PARTITION BY device_id, date_trunc('minute', ts)) AS in_minute
  FROM valid_readings
)
GROUP BY device_id, night, whole
