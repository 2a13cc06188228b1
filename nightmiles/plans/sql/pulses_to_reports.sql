WITH ingested AS (
  SELECT device_id, hour_utc, sum(weight) AS rotations
  FROM feed_rows
  GROUP BY device_id, hour_utc, minute_start
  QUALIFY rotations BETWEEN 1 AND 32767 AND hour_utc < max(hour_utc) OVER (PARTITION BY device_id)
), earlier AS (
  SELECT device_id, sum(rotations)::BIGINT AS prior_rotations
  FROM ingested
  WHERE hour_utc < '2024-10-29'
  GROUP BY device_id
)
SELECT device_id, strftime(hour_utc, '%Y-%m-%dT%H:%M:%S.%gZ') AS datetime_hour,
       sum(rotations)::BIGINT AS sum_rotations,
       (sum(sum(rotations)) OVER (PARTITION BY device_id ORDER BY hour_utc))::BIGINT
         AS cumsum_rotations,
       prior_rotations
FROM ingested LEFT JOIN earlier USING (device_id)
WHERE hour_utc >= '2024-10-29'
GROUP BY device_id, hour_utc, prior_rotations
