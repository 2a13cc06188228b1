-- Every waiting file with the hour in its name, null for stray files.
SELECT *,
       CASE WHEN regexp_full_match(file_name, '\d{4}-\d\d-\d\d-([01]\d|2[0-3])\.csv')
            THEN try_strptime(file_name, '%Y-%m-%d-%H.csv')::TIMESTAMPTZ END AS source_hour
FROM hour_files
