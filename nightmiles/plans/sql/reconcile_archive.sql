WITH archived AS (
  SELECT device_id, source_hour, ts, rotations FROM judged_lines
  WHERE is_archived AND verdict = 'good'
), loaded AS (
  SELECT device_id, source_hour, ts, rotations FROM valid_readings
), sides AS (
  SELECT *, 'both' AS side FROM (FROM archived INTERSECT ALL FROM loaded)
  UNION ALL
  SELECT *, 'archive' FROM (FROM archived EXCEPT ALL FROM loaded)
  UNION ALL
  SELECT *, 'table' FROM (FROM loaded EXCEPT ALL FROM archived)
)
SELECT device_id, source_hour,
       count(*) FILTER (side = 'both') AS n_matched,
       count(*) FILTER (side = 'archive') AS n_only_archived,
       count(*) FILTER (side = 'table') AS n_only_loaded,
       coalesce(sum(rotations) FILTER (side = 'archive'), 0)::BIGINT AS unloaded_rotations,
       CASE count(side) WHEN n_matched THEN 'in_step'
                        WHEN n_only_archived THEN 'not_loaded'
                        WHEN n_only_loaded THEN 'archive_empty'
                        ELSE 'differs' END AS state
FROM archived_files LEFT JOIN sides USING (device_id, source_hour)
GROUP BY device_id, source_hour
