SELECT * EXCLUDE (ingest_ts, source_time, batch_id),
       min(ingest_ts) AS ingest_ts,
       first(source_time ORDER BY ingest_ts, source_time) AS source_time,
       batch_id
FROM raw_states
GROUP BY ALL
