SELECT *, try_strptime(right(object_key, 17), '%Y-%m-%d-%H.csv')::TIMESTAMPTZ AS source_hour
FROM stored_files
WHERE object_key = strftime(source_hour, 'rotations/year=%Y/month=%m/day=%d/%Y-%m-%d-%H.csv')
