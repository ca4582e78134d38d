SELECT icao24, time_position,
       lag(airport) OVER (PARTITION BY icao24 ORDER BY time_position) AS left_airport,
       airport AS entered_airport
FROM ${reports_with_airport}
QUALIFY left_airport IS DISTINCT FROM entered_airport
