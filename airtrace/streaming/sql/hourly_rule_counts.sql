WITH hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ingest_ts) AS ingest_hour, count(*) AS seen,
           count(icao24) AS icao24_not_null,
           count(*) FILTER (time_position > 0) AS time_position_positive,
           count(origin_country) AS origin_country_not_null
    FROM raw_states
    GROUP BY ALL)
SELECT ingest_hour, name, value AS passed, seen - value AS failed
FROM (UNPIVOT hours ON COLUMNS(* EXCLUDE (ingest_hour, seen)))
