WITH every_hour AS (
  SELECT device_id,
         unnest(generate_series(min(hour_utc), max(hour_utc), INTERVAL 1 HOUR)) AS hour_utc
  FROM week_hours
  GROUP BY device_id
)
SELECT device_id, hour_utc, timezone('America/New_York', hour_utc) AS local_hour,
       coalesce(w.sum_rotations, 0) AS sum_rotations,
       coalesce(prior_rotations, 0)
         + max(cumsum_rotations) OVER (PARTITION BY device_id ORDER BY hour_utc)
           AS lifetime_rotations,
       lifetime_rotations * pi() * 8.5 / 63360 AS miles
FROM every_hour
LEFT JOIN week_hours w USING (device_id, hour_utc)
JOIN device_totals USING (device_id)
