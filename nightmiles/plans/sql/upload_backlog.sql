SELECT coalesce(f.device_id, m.device_id) AS device_id,
       CASE WHEN m.device_id IS NULL THEN 'missing'
            WHEN open_hour IS NULL THEN 'unusable'
            WHEN length(m.content) = 10 THEN 'date_only'
            ELSE 'hour' END AS marker_state,
       open_hour,
       count(DISTINCT source_hour) FILTER (source_hour < open_hour) AS closed_hours,
       count(DISTINCT source_hour) FILTER (open_hour IS NULL OR source_hour >= open_hour)
         AS held_hours,
       min(source_hour) FILTER (source_hour < open_hour) AS oldest_closed_hour,
       count(file_id) FILTER (source_hour IS NULL) AS stray_files
FROM named_files f FULL JOIN open_hours m ON f.device_id = m.device_id
GROUP BY 1, 2, 3
