WITH merged AS ${silver_upsert},
before AS ${flight_features},
after AS (WITH stored_states AS (FROM merged) FROM ${flight_features})
SELECT after.*,
       CASE WHEN before.icao24 IS NULL THEN 'inserted'
            WHEN before.position_count = after.position_count THEN 'kept'
            ELSE 'updated' END AS merge_action
FROM after LEFT JOIN before USING (icao24, feature_ts)
