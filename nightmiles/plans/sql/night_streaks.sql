WITH numbered AS (
  SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY device_id ORDER BY night) AS streak
  FROM (SELECT *, night - lag(night) OVER (PARTITION BY device_id ORDER BY night) > 1 AS is_start
        FROM night_sums)
)
SELECT device_id, min(night) AS first_night, max(night) AS last_night, count(*) AS n_nights,
       sum(rotations)::BIGINT AS rotations,
       row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, streak) = 1 AS is_longest,
       bool_or(night = '2024-11-05') AS is_current
FROM numbered
GROUP BY device_id, streak
