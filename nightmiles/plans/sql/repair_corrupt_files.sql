SELECT device_id, object_key, cleaned <> content AS repaired,
       octet_length(content) - octet_length(cleaned) AS n_removed,
       octet_length(cleaned) AS n_bytes, sha256(cleaned) AS content_sha256
FROM (
  SELECT *,
         CASE WHEN object_id IN (SELECT object_id FROM archived_files)
              THEN replace(content::VARCHAR, '\x00', '')::BLOB ELSE content END AS cleaned
  FROM stored_files
)
