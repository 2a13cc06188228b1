SELECT id AS object_id, line_no, device_id,
       TRY_CAST(split_part(ending, ',', 1) AS TIMESTAMPTZ) AS ts,
       TRY_CAST(split_part(ending, ',', 2) AS BIGINT) AS rotations,
       length(line) - length(ending) AS lost_bytes
FROM (
  SELECT *, regexp_extract(line, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ,\d+$') AS ending
  FROM file_lines
  WHERE is_archived
)
WHERE lost_bytes > 0 AND rotations BETWEEN 1 AND 32767 AND date_trunc('hour', ts) = source_hour
