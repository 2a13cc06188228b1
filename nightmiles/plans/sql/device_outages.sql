WITH gaps AS (
  SELECT device_id, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS last_tick, ts AS next_tick
  FROM (SELECT DISTINCT device_id, ts FROM feed_rows WHERE weight = 0)
  QUALIFY next_tick > last_tick + INTERVAL 180 SECOND
)
SELECT *, (epoch_us(next_tick) - epoch_us(last_tick)) / 1e6 AS gap_seconds,
       (SELECT count(*) FROM feed_rows p
        WHERE p.device_id = gaps.device_id AND weight = 1 AND ts > last_tick AND ts < next_tick
       ) AS pulses_inside
FROM gaps
