WITH aloft AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, time_position) AS window_start
    FROM stored_states
    WHERE NOT on_ground AND baro_altitude >= 3000
    QUALIFY time_position = max(time_position) OVER (PARTITION BY icao24, window_start))
SELECT window_start, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude))
           * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
       ))) AS distance_km,
       abs(a.baro_altitude - b.baro_altitude) AS altitude_gap
FROM aloft AS a JOIN aloft AS b USING (window_start)
WHERE a.icao24 < b.icao24 AND altitude_gap < 300 AND distance_km < 5
