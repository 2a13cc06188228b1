SELECT year(source_hour)::SMALLINT AS year, month(source_hour)::TINYINT AS month,
       day(source_hour)::TINYINT AS day, count(*) AS n_readings,
       sum(rotations)::BIGINT AS rotations,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM judged_lines
WHERE is_archived AND verdict IN ('good', 'wrong_hour')
GROUP BY ALL
