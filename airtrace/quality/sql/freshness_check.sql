WITH instants AS (
    SELECT to_timestamp(unnest(generate_series(
        ceil(epoch(min(ingest_ts)) / 300)::BIGINT, floor(epoch(max(ingest_ts)) / 300)::BIGINT
    )) * 300) AS as_of
    FROM raw_states)
SELECT as_of, max(time_position_ts) AS newest_position,
       (epoch(as_of) - floor(epoch(newest_position)))::BIGINT AS lag_seconds,
       coalesce(lag_seconds > 900, true) AS breached
FROM instants LEFT JOIN ${usable_states} ON ingest_ts <= as_of
GROUP BY as_of
