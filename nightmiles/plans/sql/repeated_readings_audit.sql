SELECT device_id, ts, count(*) AS n_copies, count(DISTINCT rotations) AS n_counts,
       max(rotations) AS max_rotations,
       (sum(rotations) - max(rotations))::BIGINT AS excess_rotations
FROM valid_readings
GROUP BY device_id, ts
HAVING count(*) > 1
