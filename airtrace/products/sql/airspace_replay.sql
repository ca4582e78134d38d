SELECT time_bucket(INTERVAL 5 MINUTE, time_position) + to_minutes(wait) AS as_of,
       icao24, time_position, callsign, longitude, latitude, baro_altitude, on_ground
FROM (SELECT *, unnest([0, 5, 10, 15]) AS wait FROM stored_states)
WHERE time_position <= as_of AND as_of < time_position + INTERVAL 15 MINUTE
QUALIFY time_position = max(time_position) OVER (PARTITION BY as_of, icao24)
