SELECT s.device_id, s.ts AS start_ts, e.ts AS end_ts,
       e.through - s.through + s.rotations AS rotations,
       (epoch_ms(e.ts) - epoch_ms(s.ts)) / 1000 + 60 AS elapsed_seconds
FROM instant_totals s
ASOF JOIN instant_totals e
  ON s.device_id = e.device_id AND s.through - s.rotations + 2373 <= e.through
QUALIFY row_number() OVER (PARTITION BY s.device_id ORDER BY elapsed_seconds, start_ts) = 1
