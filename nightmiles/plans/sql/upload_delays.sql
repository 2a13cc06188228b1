WITH hours AS (
  SELECT source_hour::DATE AS file_date, count(*) AS n_copies,
         floor((epoch_us(min(received_at)) - epoch_us(source_hour)) / 1e6)::BIGINT - 3600 AS delay
  FROM named_files
  WHERE source_hour IS NOT NULL
  GROUP BY device_id, source_hour
)
SELECT file_date, count(*) AS n_hours,
       count(*) FILTER (n_copies > 1) AS n_resent,
       count(*) FILTER (delay > 660) AS n_late,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS median_seconds,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(delay) AS max_seconds
FROM hours
GROUP BY file_date
