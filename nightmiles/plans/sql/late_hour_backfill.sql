SELECT device_id, source_hour,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN had_rows THEN 'replaced' ELSE 'added' END
         AS origin,
       count(*) AS n_rows, sum(rotations)::BIGINT AS rotations
FROM merged_readings
LEFT JOIN winning_files USING (device_id, source_hour)
LEFT JOIN (SELECT DISTINCT device_id, source_hour, true AS had_rows FROM valid_readings)
  USING (device_id, source_hour)
GROUP BY ALL
