SELECT d.device_id, place_id, distance_miles, ts AS reached_at, through AS rotations_then
FROM (SELECT * FROM home_distances WHERE distance_miles <= total_miles) d
ASOF JOIN (SELECT *, through * (pi() * 8.5 / 63360) AS progress FROM instant_totals) i
  ON d.device_id = i.device_id AND d.distance_miles <= i.progress
