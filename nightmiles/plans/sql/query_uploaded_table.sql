WITH staged AS (
  SELECT 'before' AS stage, device_id, ts, rotations, year, month FROM valid_readings
  UNION ALL
  SELECT 'after', device_id, ts, rotations, year, month FROM merged_readings
), nights AS (
  SELECT stage, device_id, (ts + INTERVAL 8 HOUR)::DATE AS night, sum(rotations) AS rotations,
         max(ts) FILTER (year = 2024 AND month >= 10) AS latest
  FROM staged GROUP BY ALL
)
SELECT stage, device_id, sum(rotations)::BIGINT AS total, max(latest) AS most_recent_activity,
       count(*) AS active_nights, first(night ORDER BY rotations DESC, night) AS best_night
FROM nights GROUP BY ALL
