SELECT time_bucket(INTERVAL 1 MINUTE, time_position) - to_minutes(back) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, airport,
       count(*) AS flight_count, avg(baro_altitude) AS avg_altitude, max(velocity) AS max_velocity
FROM (SELECT *, unnest(range(5)) AS back FROM ${near_major_airports})
GROUP BY window_start, airport
