SELECT device_id, place_id, distance_miles,
       (row_number() OVER (PARTITION BY device_id ORDER BY distance_miles, place_id))::INTEGER
         AS nearness
FROM home_distances
WHERE distance_miles <= total_miles
