SELECT *, make_timestamptz(trunc(time_position * 1e6)::BIGINT) AS time_position_ts
FROM raw_states
WHERE icao24 IS NOT NULL AND origin_country IS NOT NULL
  AND time_position > 0 AND time_position < 9.223372e12
