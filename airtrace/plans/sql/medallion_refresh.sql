WITH stored_states AS ${cleaned_states}
SELECT 'bronze' AS table_name, count(*) AS row_count, max(time_position_ts) AS newest
FROM ${bronze_states}
UNION ALL SELECT 'silver', count(*), max(time_position) FROM stored_states
UNION ALL SELECT 'last_seen', count(*), max(time_position) FROM ${last_seen}
UNION ALL SELECT 'anomaly_feed', count(*), max(time_position) FROM ${anomaly_feed}
UNION ALL SELECT 'airport_congestion', count(*), max(window_start) FROM ${closed_congestion}
