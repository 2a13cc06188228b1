SELECT species, period, len(paces) AS n_readings,
       paces[(50 * len(paces) + 99) // 100] AS p50,
       paces[(90 * len(paces) + 99) // 100] AS p90,
       paces[(99 * len(paces) + 99) // 100] AS p99
FROM (
  SELECT coalesce(d.species, 'unknown') AS species, strftime(ts, '%Y-%m') AS period,
         list(rotations ORDER BY rotations) AS paces
  FROM valid_readings LEFT JOIN devices d USING (device_id)
  GROUP BY 1, 2
)
