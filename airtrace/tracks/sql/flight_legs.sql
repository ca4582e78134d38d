SELECT icao24, leg_number, min(time_position) AS start_ts, max(time_position) AS end_ts,
       count(*) AS position_count,
       arg_min(nullif(trim(callsign, ' '), ''), time_position) AS callsign,
       coalesce(sum(step_km) FILTER (step_seconds <= 600), 0) AS distance_km,
       max(baro_altitude) AS max_altitude
FROM ${reports_by_leg}
GROUP BY icao24, leg_number
