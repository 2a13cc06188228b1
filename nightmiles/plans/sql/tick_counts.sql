SELECT p.device_id, tick_at, strftime(tick_at, '%Y-%m-%dT%H:%M:%SZ') AS datetime,
       strftime(tick_at, '%Y-%m-%d-%H.csv') AS file_name, count(*) AS rotations
FROM (SELECT * FROM feed_rows WHERE weight = 1) p
ASOF JOIN (SELECT DISTINCT device_id, ts AS tick_at FROM feed_rows WHERE weight = 0) t
  ON p.device_id = t.device_id AND p.ts <= t.tick_at
GROUP BY ALL
