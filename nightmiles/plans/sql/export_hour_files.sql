SELECT device_id,
       strftime(hour_utc, 'rotations/year=%Y/month=%m/day=%d/%Y-%m-%d-%H.csv') AS object_key,
       count(*) AS n_lines,
       string_agg(strftime(ts, '%Y-%m-%dT%H:%M:%SZ,') || rotations || chr(10), ''
                  ORDER BY date_trunc('second', ts), rotations) AS content
FROM valid_readings
GROUP BY device_id, hour_utc
