SELECT device_id, h.total_miles, place_id, place_name,
       distance_miles - h.total_miles AS miles_to_go, miles_to_go / (week_miles / 7) AS days_to_go
FROM valid_homes h
LEFT JOIN (
  SELECT * FROM home_distances
  WHERE distance_miles > total_miles
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY distance_miles, place_id) = 1
) USING (device_id)
LEFT JOIN (
  SELECT device_id, sum(rotations) * pi() * 8.5 / 63360 AS week_miles
  FROM valid_readings
  WHERE ts::DATE BETWEEN '2024-10-29' AND '2024-11-04'
  GROUP BY device_id
) USING (device_id)
