SELECT origin_country, count(*) AS row_count, count(DISTINCT icao24) AS aircraft_count,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM raw_states ANTI JOIN countries ON origin_country = country_name
WHERE origin_country IS NOT NULL
GROUP BY origin_country
