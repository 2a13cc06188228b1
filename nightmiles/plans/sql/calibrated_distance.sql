WITH sizes AS (
  SELECT device_id, measured_at, arg_max(diameter_inches, measurement_id) AS diameter
  FROM wheel_measurements
  WHERE measured_at IS NOT NULL AND diameter_inches BETWEEN 1 AND 60
  GROUP BY ALL
)
SELECT r.device_id, night, sum(r.rotations)::BIGINT AS rotations,
       coalesce(sum(r.rotations) FILTER (diameter IS NULL), 0)::BIGINT AS default_rotations,
       sum(r.rotations * pi() * coalesce(diameter, 8.5) / 63360) AS miles
FROM valid_readings r ASOF LEFT JOIN sizes s ON r.device_id = s.device_id AND r.ts >= s.measured_at
GROUP BY r.device_id, night
