SELECT *, (baro_altitude > 15000 OR velocity > 400 OR abs(vertical_rate) > 25) IS TRUE AS is_anomalous
FROM stored_states
