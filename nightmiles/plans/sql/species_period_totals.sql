SELECT all_species,
       CASE WHEN all_species THEN 'all' ELSE coalesce(d.species, 'unknown') END AS species,
       period, count(DISTINCT device_id) AS n_devices, count(*) AS n_nights,
       sum(n.rotations)::BIGINT AS rotations,
       avg(n.rotations) * pi() * 8.5 / 63360 AS miles_per_night
FROM (SELECT *, unnest([strftime(night, '%Y-%m'), strftime(night, '%Y'), 'all']) AS period
      FROM night_sums) n
LEFT JOIN devices d USING (device_id)
CROSS JOIN (VALUES (false), (true)) AS scopes(all_species)
GROUP BY 1, 2, 3
