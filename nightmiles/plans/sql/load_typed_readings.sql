SELECT year, month, day,
       count(*) FILTER (verdict = 'loaded') AS n_loaded,
       count(*) FILTER (verdict = 'bad_stamp') AS n_bad_stamp,
       count(*) FILTER (verdict = 'bad_count') AS n_bad_count,
       count(*) FILTER (verdict = 'wrong_hour') AS n_wrong_hour,
       coalesce(sum(rotations) FILTER (verdict = 'loaded'), 0)::BIGINT AS rotations,
       min(ts) FILTER (verdict = 'loaded') AS first_ts,
       max(ts) FILTER (verdict = 'loaded') AS last_ts
FROM (
  SELECT *,
         CASE WHEN ts IS NULL THEN 'bad_stamp'
              WHEN coalesce(rotations, 0) < 1 THEN 'bad_count'
              WHEN ts < source_hour OR ts >= source_hour + INTERVAL 1 HOUR THEN 'wrong_hour'
              ELSE 'loaded' END AS verdict
  FROM parsed_readings
)
GROUP BY year, month, day
