SELECT '7-day-window' AS report, strftime(hour_utc, '%Y-%m-%dT%H:%M:%S.%gZ') AS period,
       sum(r.rotations)::BIGINT AS rotations,
       (sum(sum(r.rotations)) OVER (ORDER BY hour_utc))::BIGINT AS cumsum_rotations
FROM (SELECT *, date_trunc('hour', ts) AS hour_utc FROM merged_readings) r
WHERE year >= 2023 AND ts >= '2024-10-29'
GROUP BY hour_utc
UNION ALL
SELECT 'total-rotations', 'all', sum(rotations)::BIGINT, NULL FROM merged_readings
UNION ALL
SELECT 'prior-7-day-window', 'all', sum(rotations)::BIGINT, NULL
FROM merged_readings
WHERE ts < '2024-10-29'
UNION ALL
SELECT '1-year-window', (ts + INTERVAL 8 HOUR)::DATE::VARCHAR, sum(rotations)::BIGINT, NULL
FROM merged_readings
WHERE year >= 2023
GROUP BY 2
