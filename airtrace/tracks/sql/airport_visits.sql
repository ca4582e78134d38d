SELECT icao24, airport, min(time_position) AS first_ts, max(time_position) AS last_ts,
       (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS dwell_seconds,
       count(*) AS report_count, count(*) FILTER (on_ground) AS ground_reports
FROM (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY time_position)
                - row_number() OVER (PARTITION BY icao24, airport ORDER BY time_position) AS visit
      FROM ${reports_with_airport})
WHERE airport IS NOT NULL
GROUP BY icao24, airport, visit
