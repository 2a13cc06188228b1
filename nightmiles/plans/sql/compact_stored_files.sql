WITH per_file AS (
  SELECT id AS object_id, count(*) FILTER (verdict = 'good') AS n_good,
         count(*) FILTER (verdict <> 'good') AS n_bad,
         sum(rotations) FILTER (verdict = 'good') AS good_rotations
  FROM judged_lines
  WHERE is_archived
  GROUP BY id
)
SELECT device_id, source_hour::DATE AS file_date, count(*) AS n_files,
       sum(octet_length(content))::BIGINT AS n_bytes,
       coalesce(sum(n_good), 0)::BIGINT AS n_readings,
       coalesce(sum(n_bad), 0)::BIGINT AS n_rejected,
       coalesce(sum(good_rotations), 0)::BIGINT AS rotations
FROM archived_files LEFT JOIN per_file USING (object_id)
GROUP BY ALL
