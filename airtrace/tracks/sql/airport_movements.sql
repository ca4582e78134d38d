SELECT icao24, callsign, time_position AS movement_ts,
       if(on_ground, 'landing', 'takeoff') AS movement,
       if(on_ground, airport, lag(airport) OVER track) AS airport
FROM ${reports_with_airport}
WHERE trim(callsign, ' ') <> '' AND on_ground IS NOT NULL
WINDOW track AS (PARTITION BY icao24, callsign ORDER BY time_position)
QUALIFY on_ground <> lag(on_ground) OVER track
    AND time_position <= lag(time_position) OVER track + INTERVAL 600 SECOND
