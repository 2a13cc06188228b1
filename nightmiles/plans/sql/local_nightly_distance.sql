SELECT device_id, local_night AS night, time_zone, sum(r.rotations)::BIGINT AS rotations,
       sum(r.rotations) * pi() * 8.5 / 63360 AS miles,
       coalesce(sum(r.rotations) FILTER (r.night <> local_night), 0)::BIGINT AS moved_rotations
FROM (SELECT *, (wall_clock + INTERVAL 12 HOUR)::DATE AS local_night FROM local_readings) r
GROUP BY device_id, local_night, time_zone
