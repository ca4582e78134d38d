SELECT icao24, min(time_position) AS start_ts, max(time_position) AS end_ts,
       count(*) AS position_count, max(baro_altitude) AS max_altitude, max(velocity) AS max_velocity
FROM ${reports_by_leg}
GROUP BY icao24, leg_number
HAVING end_ts + INTERVAL 20 MINUTE <= (SELECT max(time_position) FROM stored_states)
