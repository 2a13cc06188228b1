SELECT device_id, night, rotations,
       lag(rotations) OVER in_order AS previous_record,
       (lead(night) OVER in_order - night)::INTEGER AS days_held
FROM night_sums n
WHERE NOT EXISTS (
  SELECT 1 FROM night_sums e
  WHERE e.device_id = n.device_id AND e.night < n.night AND e.rotations >= n.rotations)
WINDOW in_order AS (PARTITION BY device_id ORDER BY night)
