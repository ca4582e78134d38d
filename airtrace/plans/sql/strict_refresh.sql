WITH admitted AS (FROM ${usable_states} WHERE time_position <= epoch(ingest_ts) + 600),
cutoffs AS (
    SELECT ingest_ts, max(max(time_position_ts)) OVER (
        ORDER BY ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 600 SECOND AS cutoff_ts
    FROM admitted
    GROUP BY ingest_ts),
accepted AS (
    SELECT admitted.* EXCLUDE (time_position_ts)
    FROM admitted JOIN cutoffs USING (ingest_ts)
    WHERE (time_position_ts <= cutoff_ts) IS NOT TRUE
    QUALIFY bool_and((
        abs(longitude) <= 180 AND abs(latitude) <= 90
        AND coalesce(baro_altitude, 0) >= -1000 AND coalesce(velocity, 0) >= 0
    ) IS TRUE) OVER (PARTITION BY ingest_ts, batch_id))
FROM (WITH raw_states AS (FROM accepted) FROM ${first_arrivals})
