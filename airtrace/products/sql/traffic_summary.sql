SELECT grouping(icao24, callsign, origin_country, hour_start)::INT AS rolled_up,
       icao24, callsign, origin_country, hour_start, count(DISTINCT icao24) AS active_flights,
       avg(baro_altitude) AS avg_altitude, count(*) AS report_count
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, time_position) AS hour_start FROM stored_states)
GROUP BY CUBE (icao24, callsign, origin_country, hour_start)
HAVING count(*) > 0
