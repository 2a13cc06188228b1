SELECT device_id, count(kept) AS active_hours, coalesce(sum(kept), 0)::BIGINT AS rotations,
       rotations * pi() * 8.5 / 63360 AS miles
FROM (
  SELECT device_id,
         CASE WHEN local_hour BETWEEN '2024-11-04 12:00' AND '2024-11-05 12:00'
              THEN sum_rotations END AS kept
  FROM week_hours
)
GROUP BY device_id
