SELECT icao24, time_position, callsign, squawk, lag(squawk) OVER aircraft AS previous_squawk,
       longitude, latitude, baro_altitude
FROM stored_states
WHERE squawk IS NOT NULL
WINDOW aircraft AS (PARTITION BY icao24 ORDER BY time_position)
QUALIFY squawk IN ('7500', '7600', '7700')
    AND (squawk IS DISTINCT FROM previous_squawk
         OR time_position > lag(time_position) OVER aircraft + INTERVAL 600 SECOND)
