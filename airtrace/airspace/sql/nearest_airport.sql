SELECT icao24, time_position, arg_min(airport, (km, airport)) AS airport, min(km) AS distance_km
FROM (
    SELECT icao24, time_position, airport, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude))
        * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS km
    FROM stored_states AS a, airports AS b)
GROUP BY ALL
