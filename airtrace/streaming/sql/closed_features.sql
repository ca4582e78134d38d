SELECT *
FROM ${flight_features}
WHERE feature_ts + INTERVAL 15 MINUTE <= (SELECT max(time_position) FROM stored_states)
