SELECT origin_country, time_bucket(INTERVAL 1 HOUR, time_position) AS hour_start,
       count(*) AS report_count,
       count(*) FILTER (baro_altitude > 15000) AS too_high,
       count(*) FILTER (velocity > 400) AS too_fast,
       count(*) FILTER (vertical_rate > 25) AS steep_climb,
       count(*) FILTER (vertical_rate < -25) AS steep_descent,
       count(*) FILTER (is_anomalous) AS anomaly_count,
       count(DISTINCT icao24) FILTER (is_anomalous) AS anomalous_aircraft,
       anomaly_count / report_count AS anomaly_rate
FROM ${flagged_reports}
GROUP BY origin_country, hour_start
