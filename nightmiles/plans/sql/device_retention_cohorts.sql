WITH began AS (
  SELECT device_id, date_trunc('month', min(source_hour)) AS first_month,
         count(*) OVER (PARTITION BY first_month) AS cohort_devices
  FROM valid_readings GROUP BY device_id
)
SELECT strftime(first_month, '%Y-%m') AS cohort,
       date_diff('month', first_month, source_hour)::INTEGER AS months_since,
       cohort_devices, count(DISTINCT device_id) AS active_devices,
       count(DISTINCT device_id) / cohort_devices AS retention, sum(rotations)::BIGINT AS rotations
FROM valid_readings JOIN began USING (device_id)
GROUP BY cohort, months_since, cohort_devices
