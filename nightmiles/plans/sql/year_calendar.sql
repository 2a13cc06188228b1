WITH dates AS (
  SELECT device_id, best, DATE '2024-01-01' + later::INTEGER AS night
  FROM (SELECT device_id, max(rotations) AS best
        FROM night_sums WHERE year(night) = 2024 GROUP BY ALL),
       range(366) AS days(later)
)
SELECT device_id, night, coalesce(n.rotations, 0) AS rotations,
       coalesce(n.rotations, 0) * pi() * 8.5 / 63360 AS miles,
       ceil(4 * coalesce(n.rotations, 0) / best)::INTEGER AS shade
FROM dates LEFT JOIN night_sums n USING (device_id, night)
