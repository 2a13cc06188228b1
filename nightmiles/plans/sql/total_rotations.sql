SELECT device_id, total FROM device_totals
