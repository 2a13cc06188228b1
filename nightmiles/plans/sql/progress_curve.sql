SELECT device_id, hour_utc, local_hour,
       coalesce(prior_rotations, 0) + cumsum_rotations AS lifetime_rotations,
       lifetime_rotations * pi() * 8.5 / 63360 AS miles
FROM week_hours JOIN device_totals USING (device_id)
