SELECT *, [name FOR name IN [
    CASE WHEN icao24 IS NULL THEN 'icao24_not_null' END,
    CASE WHEN coalesce(time_position, 0) <= 0 THEN 'time_position_positive' END,
    CASE WHEN origin_country IS NULL THEN 'origin_country_not_null' END
] IF name IS NOT NULL] AS failed_rules
FROM raw_states
WHERE len(failed_rules) > 0
