SELECT stored_states.*, zone_id, airport
FROM stored_states
LEFT JOIN (
    SELECT * FROM ${reports_in_zones}
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY priority, zone_id) = 1
) USING (icao24, time_position)
