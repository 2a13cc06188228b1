WITH dates AS (
  SELECT DISTINCT device_id, hour_utc::DATE + later::INTEGER AS as_of
  FROM hour_sums, range(8) AS days(later)
)
SELECT device_id, as_of,
       (sum(rotations) FILTER (hour_utc::DATE < as_of - 7))::BIGINT AS prior_rotations,
       (sum(rotations) FILTER (hour_utc::DATE >= as_of - 7))::BIGINT AS window_rotations,
       count(*) FILTER (hour_utc::DATE >= as_of - 7) AS window_hours,
       sum(rotations)::BIGINT AS total
FROM dates JOIN hour_sums USING (device_id)
WHERE as_of <= '2024-11-05' AND hour_utc::DATE <= as_of
GROUP BY device_id, as_of
