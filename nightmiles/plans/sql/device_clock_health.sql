SELECT device_id, received_at::DATE AS day,
       count(*) FILTER (weight = 1) AS n_pulses,
       count(*) FILTER (weight = 1 AND NOT is_on_time) AS n_late_pulses,
       greatest(max(epoch_us(ts) - epoch_us(received_at)), 0) / 1e6 AS clock_lead_seconds,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM feed_rows
GROUP BY ALL
