SELECT icao24, time_position, baro_altitude, velocity, vertical_rate,
       count(*) OVER context AS prior_count,
       count(*) FILTER (is_anomalous) OVER context AS prior_anomalies,
       avg(baro_altitude) OVER context AS prior_avg_altitude,
       avg(velocity) OVER context AS prior_avg_velocity
FROM ${flagged_reports}
WINDOW context AS (PARTITION BY icao24 ORDER BY epoch_us(time_position)
                   RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING)
QUALIFY is_anomalous AND time_position + INTERVAL 10 MINUTE < max(time_position) OVER ()
