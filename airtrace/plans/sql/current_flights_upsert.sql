SELECT *
FROM ${silver_upsert}
QUALIFY time_position = max(time_position) OVER (PARTITION BY icao24)
