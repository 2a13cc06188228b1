WITH ranked AS (
  SELECT *,
         (row_number() OVER (PARTITION BY night ORDER BY rotations DESC, device_id))::INTEGER
           AS standing
  FROM night_sums
)
SELECT r.night, r.standing, r.device_id, d.name, r.rotations, eve.standing AS previous_standing
FROM ranked r
LEFT JOIN ranked eve ON eve.device_id = r.device_id AND eve.night = r.night - 1
LEFT JOIN devices d ON d.device_id = r.device_id
WHERE r.standing <= 10
