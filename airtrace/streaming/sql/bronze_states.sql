SELECT *, make_timestamptz(TRY_CAST(trunc(time_position * 1e6) AS BIGINT)) AS time_position_ts
FROM raw_states
WHERE icao24 IS NOT NULL AND origin_country IS NOT NULL AND time_position > 0
