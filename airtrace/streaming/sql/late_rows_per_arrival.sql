WITH usable AS ${usable_states},
cutoffs AS (
    SELECT ingest_ts, max(max(time_position_ts)) OVER (
        ORDER BY ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 600 SECOND AS cutoff_ts
    FROM usable
    GROUP BY ingest_ts)
SELECT ingest_ts, cutoff_ts,
       count(*) FILTER ((time_position_ts <= cutoff_ts) IS NOT TRUE) AS kept_rows,
       count(*) FILTER (time_position_ts <= cutoff_ts) AS late_rows
FROM usable JOIN cutoffs USING (ingest_ts)
GROUP BY ALL
