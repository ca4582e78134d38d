SELECT *, (epoch_us(time_position) - epoch_us(previous_ts)) / 1e6 AS step_seconds,
       CASE WHEN previous_ts IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1,
           sin(radians(latitude - previous_lat) / 2) ** 2 + cos(radians(previous_lat))
           * cos(radians(latitude)) * sin(radians(longitude - previous_lon) / 2) ** 2
       ))) END AS step_km
FROM (
    SELECT *, lag(time_position) OVER aircraft AS previous_ts,
           lag(latitude) OVER aircraft AS previous_lat,
           lag(longitude) OVER aircraft AS previous_lon,
           lag(baro_altitude) OVER aircraft AS previous_altitude
    FROM stored_states
    WINDOW aircraft AS (PARTITION BY icao24 ORDER BY time_position))
