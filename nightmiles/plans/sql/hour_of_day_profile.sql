SELECT d.device_id, slot::INTEGER AS hour_of_day,
       coalesce(sum(r.rotations), 0)::BIGINT AS rotations,
       count(DISTINCT wall_clock::DATE) AS active_days,
       coalesce(sum(r.rotations), 0) / total AS share
FROM device_totals d
CROSS JOIN range(24) AS slots(slot)
LEFT JOIN local_readings r ON r.device_id = d.device_id AND hour(wall_clock) = slot
GROUP BY d.device_id, slot, total
