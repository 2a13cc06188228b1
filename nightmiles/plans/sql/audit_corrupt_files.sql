SELECT device_id, object_key, source_hour AS file_hour, octet_length(content) AS n_bytes,
       len(string_split(content::VARCHAR, '\x00')) - 1 AS n_nul, n_nul > 0 AS is_corrupt
FROM archived_files
