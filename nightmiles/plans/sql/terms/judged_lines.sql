SELECT is_archived, id, device_id, source_hour, line_no, ts, rotations,
       CASE WHEN len(fields) <> 2 THEN 'bad_fields'
            WHEN ts IS NULL THEN 'bad_stamp'
            WHEN coalesce(rotations, 0) NOT BETWEEN 1 AND 32767 THEN 'bad_count'
            WHEN date_trunc('hour', ts) <> source_hour THEN 'wrong_hour'
            ELSE 'good' END AS verdict
FROM (
  SELECT *,
         CASE WHEN fields[1] >= '0001' AND regexp_full_match(fields[1],
  '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{3})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
              THEN TRY_CAST(fields[1] AS TIMESTAMPTZ) END AS ts,
         CASE WHEN regexp_full_match(fields[2], '\d+') THEN TRY_CAST(fields[2] AS BIGINT) END
           AS rotations
  FROM (
    SELECT *,
           [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line, ',')] AS fields
    FROM file_lines
  )
)
