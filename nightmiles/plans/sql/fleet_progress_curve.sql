WITH debuts AS (SELECT min(hour_utc) AS debut FROM hour_sums GROUP BY device_id)
SELECT *, cumsum_rotations * pi() * 8.5 / 63360 AS miles,
       (SELECT count(*) FROM debuts WHERE debut <= hour_utc) AS devices_so_far
FROM (
  SELECT hour_utc, sum(rotations)::BIGINT AS sum_rotations, count(*) AS active_devices,
         (sum(sum(rotations)) OVER (ORDER BY hour_utc))::BIGINT AS cumsum_rotations
  FROM hour_sums
  GROUP BY hour_utc
)
