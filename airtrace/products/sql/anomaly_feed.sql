SELECT icao24, callsign, origin_country, time_position, longitude, latitude,
       baro_altitude, velocity, vertical_rate, ingest_ts
FROM ${flagged_reports}
WHERE is_anomalous
