SELECT icao24, time_position, previous_ts, step_km AS distance_km,
       step_km * 1000 / step_seconds AS implied_speed
FROM ${steps}
WHERE distance_km > 1 AND implied_speed > 400
