SELECT report, device_id,
       count(*) FILTER (meant) AS n_missed,
       coalesce(sum(rotations) FILTER (meant), 0)::BIGINT AS missed_rotations,
       count(*) FILTER (kept) AS n_stray,
       coalesce(sum(rotations) FILTER (kept), 0)::BIGINT AS stray_rotations
FROM (
  SELECT *, '7-day-window' AS report, ts >= '2024-10-29' AS meant,
         ts >= '2024-10-29' AND year >= 2023 AS kept
  FROM valid_readings
  UNION ALL
  SELECT *, '1-year-window', ts >= '2023-01-01', year >= 2023 FROM valid_readings
  UNION ALL
  SELECT *, 'most-recent-activity', ts >= '2024-10-01', year = 2024 AND month >= 10
  FROM valid_readings
)
WHERE meant <> kept
GROUP BY report, device_id
