SELECT device_id, strftime(max(ts), '%Y-%m-%d-%H') AS marker, max(ts) AS last_seen,
       max(ts) FILTER (weight = 1) AS last_pulse,
       CASE WHEN last_pulse >= recently THEN 'running'
            WHEN last_seen >= recently THEN 'idle'
            ELSE 'silent' END AS status
FROM feed_rows, (SELECT max(received_at) - INTERVAL 10 MINUTE AS recently FROM feed_rows)
GROUP BY device_id, recently
