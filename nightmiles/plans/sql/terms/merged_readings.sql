-- The readings after every closed hour's newest file has replaced that hour.
SELECT device_id, source_hour, ts, rotations, year, month
FROM valid_readings ANTI JOIN winning_files USING (device_id, source_hour)
UNION ALL
SELECT device_id, source_hour, ts, rotations, year(source_hour), month(source_hour)
FROM landed_lines
