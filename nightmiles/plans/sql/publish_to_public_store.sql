WITH kept AS (
  SELECT *, (as_of - 7)::TIMESTAMPTZ AS cutoff
  FROM valid_readings,
       (VALUES ('private', DATE '2024-10-06'), ('private', DATE '2024-11-05'),
               ('public', DATE '2024-11-05')) AS runs(store, as_of)
)
SELECT store, as_of, 'total-rotations' AS report, device_id, 1::BIGINT AS n_rows,
       sum(rotations)::BIGINT AS rotations
FROM kept GROUP BY ALL
UNION ALL
SELECT store, as_of, 'prior-7-day-window', device_id, 1,
       (sum(rotations) FILTER (ts < cutoff))::BIGINT
FROM kept GROUP BY ALL
UNION ALL
SELECT store, as_of, '7-day-window', device_id, count(DISTINCT hour_utc), sum(rotations)::BIGINT
FROM kept WHERE year >= 2023 AND ts >= cutoff GROUP BY ALL
UNION ALL
SELECT store, as_of, '1-year-window', device_id, count(DISTINCT night), sum(rotations)::BIGINT
FROM kept WHERE year >= 2023 GROUP BY ALL
