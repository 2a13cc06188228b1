SELECT device_id, sum_rotations, datetime_hour, cumsum_rotations FROM week_hours
