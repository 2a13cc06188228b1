SELECT *,
       date_trunc('minute', ts) AS minute_start,
       date_trunc('hour', ts) AS hour_utc,
       received_at <= ts + INTERVAL 10 MINUTE AS is_on_time
FROM pulses
WHERE ts IS NOT NULL AND weight IN (0, 1)
