WITH marked AS (
  SELECT device_id, ts, count(*) AS n,
         ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 10 SECOND AS is_start
  FROM feed_rows
  WHERE weight = 1 AND is_on_time
  GROUP BY device_id, ts
), numbered AS (
  SELECT *,
         count(*) FILTER (is_start) OVER (PARTITION BY device_id ORDER BY ts) AS spell FROM marked
)
SELECT device_id, min(ts) AS spell_start, max(ts) AS spell_end, sum(n)::BIGINT AS rotations,
       (rotations - 1) * pi() * 8.5 / 63360
         / nullif((epoch_us(spell_end) - epoch_us(spell_start)) / 3.6e9, 0) AS mph
FROM numbered
GROUP BY device_id, spell
