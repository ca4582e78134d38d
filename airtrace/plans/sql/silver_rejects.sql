SELECT *, [name FOR name IN [
    CASE WHEN (abs(longitude) <= 180) IS NOT TRUE THEN 'longitude_range' END,
    CASE WHEN (abs(latitude) <= 90) IS NOT TRUE THEN 'latitude_range' END,
    CASE WHEN baro_altitude < -1000 THEN 'altitude_floor' END,
    CASE WHEN velocity < 0 THEN 'velocity_nonneg' END
] IF name IS NOT NULL] AS failed_rules
FROM ${first_arrivals}
WHERE len(failed_rules) > 0
