SELECT device_id, TRY_CAST(d.lat AS DOUBLE) AS home_lat, TRY_CAST(d.lon AS DOUBLE) AS home_lon,
       coalesce(total, 0) * (pi() * 8.5 / 63360) AS total_miles
FROM devices d LEFT JOIN device_totals USING (device_id)
WHERE regexp_full_match(d.lat, '[+-]?\d+(\.\d+)?') AND abs(home_lat) <= 90
  AND regexp_full_match(d.lon, '[+-]?\d+(\.\d+)?') AND abs(home_lon) <= 180
