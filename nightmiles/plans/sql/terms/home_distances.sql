-- By brute force: from every home to every place.
SELECT device_id, total_miles, place_id, name AS place_name, wiki_id,
       round(2 * 3958.7613 * asin(least(1, sqrt(
         sin(radians(lat - home_lat) / 2) ** 2
         + cos(radians(home_lat)) * cos(radians(lat)) * sin(radians(lon - home_lon) / 2) ** 2
       ))), 6) AS distance_miles
FROM valid_homes, valid_places
