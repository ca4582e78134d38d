SELECT time_bucket(INTERVAL 1 MINUTE, time_position) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end, airport,
       count(*) AS flight_count, avg(baro_altitude) AS avg_altitude, max(velocity) AS max_velocity
FROM ${near_major_airports}
GROUP BY window_start, airport
