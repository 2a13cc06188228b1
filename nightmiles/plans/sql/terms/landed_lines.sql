SELECT device_id, source_hour, line_no, id AS file_id, ts, rotations
FROM judged_lines
WHERE NOT is_archived AND verdict = 'good' AND id IN (SELECT file_id FROM winning_files)
