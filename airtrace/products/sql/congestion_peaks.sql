SELECT airport, (window_start AT TIME ZONE 'UTC')::DATE AS event_date,
       row_number() OVER (PARTITION BY airport, event_date
                          ORDER BY aircraft_count DESC, flight_count DESC, window_start
       )::INT AS peak_rank,
       window_start, aircraft_count, flight_count
FROM (SELECT airport, time_bucket(INTERVAL 1 MINUTE, time_position) AS window_start,
             count(DISTINCT icao24) AS aircraft_count, count(*) AS flight_count
      FROM ${reports_in_boxes}
      GROUP BY ALL)
QUALIFY peak_rank <= 3
