SELECT r.*,
       coalesce(z.name, 'America/New_York') AS time_zone,
       timezone(coalesce(z.name, 'America/New_York'), r.ts) AS wall_clock
FROM valid_readings r
LEFT JOIN devices d USING (device_id)
LEFT JOIN pg_timezone_names() z ON z.name = d.time_zone
