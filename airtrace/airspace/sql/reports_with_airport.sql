SELECT *
FROM stored_states
LEFT JOIN (
    SELECT icao24, time_position, min(airport) AS airport FROM ${reports_in_boxes} GROUP BY ALL
) USING (icao24, time_position)
