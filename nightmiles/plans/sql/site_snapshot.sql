WITH weeks AS (
  SELECT d.device_id, list(coalesce(h.rotations, 0) ORDER BY slot) AS week_rotations
  FROM devices d
  CROSS JOIN range(TIMESTAMPTZ '2024-10-29', TIMESTAMPTZ '2024-11-06', INTERVAL 1 HOUR)
    AS slots(slot)
  LEFT JOIN hour_sums h ON h.device_id = d.device_id AND h.hour_utc = slot
  GROUP BY d.device_id
), figures AS (
  SELECT device_id, max(ts) AS latest_activity,
         sum(rotations) FILTER (timezone('America/New_York', hour_utc)
                                BETWEEN '2024-11-04 12:00' AND '2024-11-05 12:00') AS last_night
  FROM valid_readings
  GROUP BY device_id
)
SELECT device_id, name,
       coalesce(total, 0) * pi() * 8.5 / 63360 AS total_miles,
       coalesce(last_night, 0) * pi() * 8.5 / 63360 AS last_night_miles,
       coalesce(prior_rotations, 0) AS prior_rotations,
       latest_activity, week_rotations
FROM devices
JOIN weeks USING (device_id)
LEFT JOIN figures USING (device_id)
LEFT JOIN device_totals USING (device_id)
