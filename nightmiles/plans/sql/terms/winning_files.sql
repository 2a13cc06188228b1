-- The newest file of every closed hour.
SELECT file_id, device_id, source_hour
FROM named_files JOIN open_hours USING (device_id)
WHERE source_hour < open_hour
QUALIFY row_number() OVER (
  PARTITION BY device_id, source_hour ORDER BY received_at DESC, file_id DESC) = 1
