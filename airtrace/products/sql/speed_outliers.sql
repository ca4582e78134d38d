WITH centred AS (
    SELECT icao24, time_position, floor(baro_altitude / 1000)::BIGINT AS altitude_band, velocity,
           median(velocity) OVER (PARTITION BY altitude_band) AS median_velocity
    FROM stored_states
    WHERE NOT on_ground AND velocity IS NOT NULL AND baro_altitude IS NOT NULL)
SELECT *, median(abs(velocity - median_velocity)) OVER (PARTITION BY altitude_band) AS mad,
       0.6745 * (velocity - median_velocity) / nullif(mad, 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
