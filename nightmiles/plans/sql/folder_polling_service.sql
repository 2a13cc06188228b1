WITH arrived AS (
  SELECT *, CASE WHEN received_at < '2024-10-29 02:00' THEN 1
                 WHEN received_at < '2024-10-31 06:00' THEN 2 ELSE 3 END AS pass
  FROM feed_rows
), markers_by_pass AS (
  SELECT device_id, pass, max(max(hour_utc)) OVER (PARTITION BY device_id ORDER BY pass) AS marker
  FROM arrived GROUP BY device_id, pass
), taken AS (
  SELECT own.device_id, hour_utc, min(later.pass) AS pass
  FROM (SELECT DISTINCT device_id, hour_utc, pass FROM arrived WHERE weight = 1) own
  JOIN markers_by_pass later
    ON later.device_id = own.device_id AND later.pass >= own.pass AND hour_utc < marker
  GROUP BY own.device_id, hour_utc, own.pass
), minutes AS (
  SELECT device_id, hour_utc, count(*) AS n
  FROM arrived WHERE weight = 1 GROUP BY device_id, hour_utc, minute_start
)
SELECT device_id, hour_utc, coalesce(passes, []) AS stored_in,
       coalesce(sum(n) FILTER (passes IS NOT NULL AND n <= 32767), 0)::BIGINT AS stored_rotations,
       coalesce(sum(n) FILTER (passes IS NULL), 0)::BIGINT AS waiting_rotations
FROM minutes
LEFT JOIN (SELECT device_id, hour_utc, list(DISTINCT pass ORDER BY pass) AS passes
           FROM taken GROUP BY ALL) USING (device_id, hour_utc)
GROUP BY device_id, hour_utc, passes
