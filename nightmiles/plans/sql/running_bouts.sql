WITH marked AS (
  SELECT device_id, ts, count(*) AS n, sum(rotations) AS total, max(rotations) AS peak,
         ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 90 SECOND AS is_start
  FROM valid_readings
  GROUP BY device_id, ts
), numbered AS (
  SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY device_id ORDER BY ts) AS bout FROM marked
)
SELECT device_id, min(ts) AS bout_start, max(ts) AS bout_end, sum(n)::BIGINT AS n_readings,
       sum(total)::BIGINT AS rotations, max(peak) AS peak_rotations,
       (epoch_ms(min(ts)) - epoch_ms(lag(max(ts)) OVER (PARTITION BY device_id ORDER BY bout)))
         // 1000 AS rest_seconds
FROM numbered
GROUP BY device_id, bout
