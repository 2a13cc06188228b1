SELECT *, year(source_hour)::SMALLINT AS year, month(source_hour)::TINYINT AS month,
       day(source_hour)::TINYINT AS day
FROM landed_lines
