SELECT device_id,
       (row_number() OVER (PARTITION BY device_id ORDER BY distance_miles, place_id))::INTEGER
         AS nearness,
       place_id, place_name, distance_miles
FROM home_distances
QUALIFY nearness <= 5
