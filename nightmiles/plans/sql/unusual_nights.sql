WITH norms AS (
  SELECT device_id, n.night + later::INTEGER AS night, median(rotations)::DOUBLE AS baseline
  FROM night_sums n, range(1, 15) AS days(later)
  GROUP BY 1, 2
  HAVING count(*) >= 7
)
SELECT device_id, night, coalesce(n.rotations, 0) AS rotations, baseline,
       CASE WHEN coalesce(n.rotations, 0) < baseline / 4 THEN 'low'
            WHEN n.rotations > baseline * 3 THEN 'high' END AS flag
FROM norms LEFT JOIN night_sums n USING (device_id, night)
WHERE night <= '2024-11-05' AND flag IS NOT NULL
