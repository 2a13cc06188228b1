SELECT device_id, prior_rotations FROM device_totals
