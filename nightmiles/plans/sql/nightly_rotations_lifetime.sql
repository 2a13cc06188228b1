SELECT device_id, rotations AS value, night AS day FROM night_sums
