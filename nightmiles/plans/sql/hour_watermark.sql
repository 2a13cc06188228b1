SELECT device_id, max(hour_utc) AS open_hour, m.open_hour AS marker_hour,
       date_diff('hour', m.open_hour, max(hour_utc)) AS hours_behind
FROM feed_rows LEFT JOIN open_hours m USING (device_id)
GROUP BY device_id, m.open_hour
