SELECT device_id, '7-day-window' AS report, datetime_hour AS period, sum_rotations AS rotations,
       cumsum_rotations
FROM week_hours
UNION ALL
SELECT device_id, 'total-rotations', 'all', total, NULL FROM device_totals
UNION ALL
SELECT device_id, 'prior-7-day-window', 'all', prior_rotations, NULL FROM device_totals
UNION ALL
SELECT device_id, '1-year-window', night::VARCHAR, sum(rotations)::BIGINT, NULL
FROM valid_readings
WHERE year >= 2023
GROUP BY device_id, night
