SELECT device_id, content,
       CASE WHEN regexp_full_match(content, '\d{4}-\d\d-\d\d-([01]\d|2[0-3])')
            THEN try_strptime(content, '%Y-%m-%d-%H')
            WHEN regexp_full_match(content, '\d{4}-\d\d-\d\d')
            THEN try_strptime(content, '%Y-%m-%d') END::TIMESTAMPTZ AS open_hour
FROM markers
