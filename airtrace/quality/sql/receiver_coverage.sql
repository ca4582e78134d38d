SELECT time_bucket(INTERVAL 1 HOUR, ingest_ts) AS ingest_hour, receiver, count(*) AS row_count,
       count(DISTINCT icao24) AS aircraft_count, count(*) FILTER (receivers = 1) AS sole_rows
FROM (SELECT ingest_ts, icao24, unnest(list_distinct(sensors)) AS receiver,
             list_unique(sensors) AS receivers
      FROM raw_states)
GROUP BY ALL
