-- The lines of waiting and archived files. A BLOB cast to text shows awkward bytes as \xHH; those
-- that cannot be part of a reading become one question mark each.
SELECT is_archived, id, device_id, source_hour,
       generate_subscripts(pieces, 1)::INTEGER AS line_no, unnest(pieces) AS line
FROM (
  SELECT *,
         replace(replace(content::VARCHAR, '\x00', ''), '\x22', '"') AS escaped,
         regexp_replace(regexp_replace(escaped, '\\x0[AD]', chr(10), 'g'), '\\x..', '?', 'g')
           AS plain,
         regexp_extract_all(plain, '[^\n]+') AS pieces
  FROM (
    SELECT false AS is_archived, file_id AS id, device_id, source_hour, content
    FROM named_files WHERE source_hour IS NOT NULL
    UNION ALL
    SELECT true, object_id, device_id, source_hour, content FROM archived_files
  )
)
