SELECT * EXCLUDE (sensors, source_time, batch_id, time_position_ts, place) REPLACE (
    time_position_ts AS time_position,
    make_timestamptz(TRY_CAST(trunc(last_contact * 1e6) AS BIGINT)) AS last_contact)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY icao24, time_position
        ORDER BY ingest_ts, callsign NULLS FIRST, origin_country, last_contact NULLS FIRST,
            longitude NULLS FIRST, latitude NULLS FIRST, baro_altitude NULLS FIRST,
            on_ground NULLS FIRST, velocity NULLS FIRST, true_track NULLS FIRST,
            vertical_rate NULLS FIRST, geo_altitude NULLS FIRST, squawk NULLS FIRST,
            spi NULLS FIRST, position_source NULLS FIRST) AS place
    FROM ${usable_states})
WHERE place = 1
