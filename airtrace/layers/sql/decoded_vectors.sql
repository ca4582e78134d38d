SELECT v ->> 0 AS icao24, v ->> 1 AS callsign, v ->> 2 AS origin_country,
       TRY_CAST(v ->> 3 AS DOUBLE) AS time_position, TRY_CAST(v ->> 4 AS DOUBLE) AS last_contact,
       TRY_CAST(v ->> 5 AS DOUBLE) AS longitude, TRY_CAST(v ->> 6 AS DOUBLE) AS latitude,
       TRY_CAST(v ->> 7 AS DOUBLE) AS baro_altitude, TRY_CAST(v ->> 8 AS BOOLEAN) AS on_ground,
       TRY_CAST(v ->> 9 AS DOUBLE) AS velocity, TRY_CAST(v ->> 10 AS DOUBLE) AS true_track,
       TRY_CAST(v ->> 11 AS DOUBLE) AS vertical_rate, TRY_CAST(v ->> 12 AS DOUBLE[]) AS sensors,
       TRY_CAST(v ->> 13 AS DOUBLE) AS geo_altitude, v ->> 14 AS squawk,
       TRY_CAST(v ->> 15 AS BOOLEAN) AS spi, TRY_CAST(v ->> 16 AS BIGINT) AS position_source,
       fetched_at AS ingest_ts,
       coalesce(source_time, floor(epoch(fetched_at))::BIGINT) AS source_time,
       floor(epoch(fetched_at))::BIGINT AS batch_id,
       snapshot_id, (place - 1)::INT AS vector_index
FROM (SELECT *, unnest(vectors) AS v, generate_subscripts(vectors, 1) AS place
      FROM ${parsed_snapshots})
