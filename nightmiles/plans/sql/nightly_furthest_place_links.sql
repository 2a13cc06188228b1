WITH progress AS (
  SELECT device_id, night,
         sum(rotations) OVER (PARTITION BY device_id ORDER BY night) * (pi() * 8.5 / 63360)
           AS miles_so_far
  FROM night_sums SEMI JOIN valid_homes USING (device_id)
), milestones AS (
  SELECT device_id, distance_miles, min(place_id) AS place_id
  FROM home_distances
  WHERE distance_miles <= total_miles
  GROUP BY ALL
), articles AS (
  SELECT place_id, [s FOR s IN sitelinks IF s.site = 'enwiki' AND s.url IS NOT NULL][1] AS link
  FROM places JOIN place_articles USING (wiki_id)
)
SELECT p.device_id, night, miles_so_far, m.place_id, link.title AS article_title,
       link.url AS article_url
FROM progress p
ASOF LEFT JOIN milestones m ON p.device_id = m.device_id AND p.miles_so_far >= m.distance_miles
LEFT JOIN articles a ON a.place_id = m.place_id
