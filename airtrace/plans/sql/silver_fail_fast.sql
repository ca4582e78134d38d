SELECT batch_id,
       count(*) FILTER (checked) AS checked_rows,
       count(*) FILTER (checked AND in_range IS NOT TRUE) AS violating_rows,
       violating_rows = 0 AS accepted,
       CASE WHEN accepted THEN checked_rows ELSE 0 END AS written_rows
FROM (
    SELECT batch_id,
           icao24 IS NOT NULL AND origin_country IS NOT NULL AND time_position > 0 AS checked,
           abs(longitude) <= 180 AND abs(latitude) <= 90
               AND coalesce(baro_altitude, 0) >= -1000 AND coalesce(velocity, 0) >= 0 AS in_range
    FROM raw_states)
GROUP BY batch_id
