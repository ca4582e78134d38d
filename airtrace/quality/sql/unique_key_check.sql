SELECT icao24, time_position, count(*) - count(batch_id) AS stored_count,
       count(batch_id) AS raw_count, count(DISTINCT batch_id) AS batch_count
FROM (
    SELECT icao24, time_position, NULL AS batch_id FROM stored_states
    UNION ALL
    SELECT icao24, make_timestamptz(trunc(time_position * 1e6)::BIGINT), batch_id
    FROM raw_states
    WHERE icao24 IS NOT NULL AND time_position > 0 AND time_position < 9.223372e12)
GROUP BY icao24, time_position
HAVING count(*) > 1
