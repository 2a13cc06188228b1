-- NaN needs its own test: Parquet statistics leave it out, and DuckDB trusts them for ranges.
SELECT * FROM places WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT isnan(lat + lon)
