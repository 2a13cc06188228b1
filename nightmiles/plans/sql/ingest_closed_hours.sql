WITH counts AS (
  SELECT w.file_id, count(*) FILTER (verdict = 'good') AS n_good,
         count(*) FILTER (verdict <> 'good') AS n_bad
  FROM winning_files w LEFT JOIN judged_lines l ON l.id = w.file_id AND NOT l.is_archived
  GROUP BY w.file_id
)
SELECT file_id, device_id, source_hour AS file_hour,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
            WHEN source_hour IS NULL THEN 'bad_name'
            WHEN open_hour IS NULL THEN 'no_marker'
            WHEN source_hour >= open_hour THEN 'open'
            WHEN n_good IS NULL THEN 'replaced'
            ELSE 'ingested' END AS status,
       CASE WHEN n_good IS NOT NULL THEN strftime(source_hour, 'year=%Y/month=%m/day=%d') END
         AS folder,
       coalesce(n_good, 0) AS n_rows,
       coalesce(n_bad, 0) AS n_rejected
FROM named_files
LEFT JOIN open_hours USING (device_id)
LEFT JOIN counts USING (file_id)
