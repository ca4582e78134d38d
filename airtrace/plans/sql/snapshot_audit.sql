SELECT snapshot_id, status, source_time, len(vectors) AS vector_count,
       len([1 FOR v IN vectors IF coalesce(json_array_length(v), 0) < 17]) AS short_vectors,
       len([1 FOR v IN vectors IF json_array_length(v) > 17]) AS long_vectors
FROM ${parsed_snapshots}
