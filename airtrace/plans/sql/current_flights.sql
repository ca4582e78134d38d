SELECT *
FROM stored_states
QUALIFY time_position = max(time_position) OVER (PARTITION BY icao24)
