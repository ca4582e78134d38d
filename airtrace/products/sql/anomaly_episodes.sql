WITH marked AS (
    SELECT *, (lag(is_anomalous) OVER aircraft
               AND time_position <= lag(time_position) OVER aircraft + INTERVAL 600 SECOND
              ) IS NOT TRUE AS opens
    FROM ${flagged_reports}
    WINDOW aircraft AS (PARTITION BY icao24 ORDER BY time_position))
SELECT icao24, min(time_position) AS start_ts, max(time_position) AS end_ts,
       count(*) AS report_count, max(baro_altitude) AS max_altitude, max(velocity) AS max_velocity,
       max(abs(vertical_rate)) AS max_abs_vertical_rate
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY icao24 ORDER BY time_position) AS episode
      FROM marked
      WHERE is_anomalous)
GROUP BY icao24, episode
