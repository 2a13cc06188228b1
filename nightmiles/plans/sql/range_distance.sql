WITH hours AS (SELECT *, timezone('America/New_York', hour_utc) AS wall_clock FROM hour_sums)
SELECT request_id, r.device_id, count(hour_utc) AS active_hours,
       coalesce(sum(h.rotations), 0)::BIGINT AS rotations,
       coalesce(sum(h.rotations), 0) * pi() * 8.5 / 63360 AS miles
FROM range_requests r
LEFT JOIN hours h
  ON h.device_id = r.device_id
 AND wall_clock BETWEEN coalesce(start_local, '-infinity') AND coalesce(end_local, 'infinity')
GROUP BY request_id, r.device_id
