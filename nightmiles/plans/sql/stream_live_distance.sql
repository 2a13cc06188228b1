SELECT device_id, coalesce(total, 0)::BIGINT AS stored_rotations,
       count(*) FILTER (stored_until IS NULL OR ts > stored_until) AS live_rotations,
       (stored_rotations + live_rotations) * pi() * 8.5 / 63360 AS miles
FROM feed_rows
LEFT JOIN (SELECT device_id, sum(rotations) AS total, max(ts) AS stored_until
           FROM valid_readings GROUP BY device_id) USING (device_id)
WHERE weight = 1
GROUP BY device_id, total
