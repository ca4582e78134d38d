WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY icao24, callsign ORDER BY time_position) AS place
    FROM ${reports_with_airport}
    WHERE trim(callsign, ' ') <> '' AND on_ground IS NOT NULL),
flights AS (
    SELECT icao24, lag(airport) OVER track AS origin, airport AS destination,
           (epoch_us(time_position) - epoch_us(lag(time_position) OVER track)) / 6e7 AS duration
    FROM numbered
    WHERE on_ground
    WINDOW track AS (PARTITION BY icao24, callsign ORDER BY place)
    QUALIFY place > lag(place) OVER track + 1)
SELECT origin, destination, count(*) AS flight_count, count(DISTINCT icao24) AS aircraft_count,
       avg(duration) AS avg_minutes
FROM flights
WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY ALL
