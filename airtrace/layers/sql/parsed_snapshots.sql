WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM snapshots),
judged AS (
    SELECT *, json_extract(document, '$.states[*]') AS entries, coalesce(
        json_type(document) = 'OBJECT'
        AND coalesce(json_type(document, '$.time'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        AND coalesce(json_type(document, '$.states'), 'NULL') IN ('NULL', 'ARRAY')
        AND len([1 FOR entry IN entries IF json_type(entry) NOT IN ('NULL', 'ARRAY')]) = 0,
        false) AS is_sound
    FROM documents)
SELECT snapshot_id, fetched_at,
       CASE WHEN body IS NULL THEN 'missing' WHEN NOT is_sound THEN 'corrupt'
            WHEN len(entries) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN is_sound THEN (document ->> 'time')::BIGINT END AS source_time,
       CASE WHEN is_sound THEN entries ELSE [] END AS vectors
FROM judged
