WITH bronze AS (
    SELECT 'bronze' AS dataset, count(*) AS seen, count(icao24) AS icao24_not_null,
           count(*) FILTER (time_position > 0) AS time_position_positive,
           count(origin_country) AS origin_country_not_null
    FROM raw_states),
silver AS (
    SELECT 'silver' AS dataset, count(*) AS seen,
           count(*) FILTER (abs(longitude) <= 180) AS longitude_range,
           count(*) FILTER (abs(latitude) <= 90) AS latitude_range,
           count(*) FILTER (coalesce(baro_altitude, 0) >= -1000) AS altitude_floor,
           count(*) FILTER (coalesce(velocity, 0) >= 0) AS velocity_nonneg
    FROM ${first_arrivals})
SELECT dataset, name, value AS passed, seen - value AS failed
FROM (FROM (UNPIVOT bronze ON COLUMNS(* EXCLUDE (dataset, seen)))
      UNION ALL
      FROM (UNPIVOT silver ON COLUMNS(* EXCLUDE (dataset, seen))))
