SELECT id AS file_id, line_no, device_id, verdict,
       CASE WHEN verdict IN ('good', 'wrong_hour') THEN ts END AS ts,
       CASE WHEN verdict IN ('good', 'wrong_hour') THEN rotations END AS rotations
FROM judged_lines
WHERE NOT is_archived
