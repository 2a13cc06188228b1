WITH merged AS (
  SELECT device_id, (ts + INTERVAL 8 HOUR)::DATE AS night, sum(rotations)::BIGINT AS new_value
  FROM merged_readings
  GROUP BY ALL
)
SELECT device_id, night,
       CASE WHEN rotations IS NULL THEN 'insert' WHEN new_value IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       rotations AS old_value, new_value
FROM night_sums FULL JOIN merged USING (device_id, night)
WHERE rotations IS DISTINCT FROM new_value
