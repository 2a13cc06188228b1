SELECT device_id, h.total_miles, place_id, place_name, wiki_id, distance_miles
FROM valid_homes h
LEFT JOIN (
  SELECT * FROM home_distances
  WHERE distance_miles <= total_miles
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY distance_miles DESC, place_id) = 1
) USING (device_id)
