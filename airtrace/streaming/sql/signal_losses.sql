SELECT icao24, time_position AS last_seen_ts, callsign, longitude, latitude, baro_altitude
FROM stored_states
QUALIFY NOT on_ground
    AND (lead(time_position) OVER (PARTITION BY icao24 ORDER BY time_position)
         <= time_position + INTERVAL 600 SECOND) IS NOT TRUE
    AND time_position + INTERVAL 20 MINUTE < max(time_position) OVER ()
