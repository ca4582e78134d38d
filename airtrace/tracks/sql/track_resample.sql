WITH between_reports AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, previous_ts) + to_minutes(ahead) AS grid_ts,
           (epoch_us(grid_ts) - epoch_us(previous_ts)) / 1e6 / step_seconds AS part,
           CASE WHEN longitude - previous_lon > 180 THEN longitude - 360
                WHEN longitude - previous_lon < -180 THEN longitude + 360
                ELSE longitude END AS unwrapped
    FROM (SELECT *, unnest(range(1, 11)) AS ahead FROM ${steps} WHERE step_seconds <= 600)
    WHERE grid_ts < time_position)
SELECT icao24, time_position AS grid_ts, longitude, latitude, baro_altitude, false AS interpolated
FROM stored_states
WHERE epoch_us(time_position) % 60000000 = 0
UNION ALL
SELECT icao24, grid_ts, (previous_lon + part * (unwrapped - previous_lon) + 540) % 360 - 180,
       previous_lat + part * (latitude - previous_lat),
       previous_altitude + part * (baro_altitude - previous_altitude), true
FROM between_reports
