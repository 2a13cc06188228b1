SELECT device_id, object_key, source_hour AS file_hour, octet_length(content) AS n_bytes,
       hex(content) AS content_hex
FROM archived_files
WHERE source_hour::DATE BETWEEN '2024-07-01' AND '2024-10-31' AND hour(source_hour) <= 11
