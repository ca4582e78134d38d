SELECT zone_id, airport, time_bucket(INTERVAL 1 MINUTE, time_position) AS window_start,
       count(*) AS flight_count, count(DISTINCT icao24) AS aircraft_count,
       avg(baro_altitude) AS avg_altitude, max(velocity) AS max_velocity
FROM ${reports_in_zones}
GROUP BY ALL
