SELECT icao24, (time_position AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS report_count,
       coalesce(sum(micros) FILTER (micros <= 6e8 AND NOT on_ground), 0) / 1e6 AS airborne_seconds,
       coalesce(sum(micros) FILTER (micros <= 6e8 AND on_ground), 0) / 1e6 AS ground_seconds,
       count(*) FILTER (micros <= 6e8 AND on_ground AND NOT then_on_ground) AS takeoffs
FROM (SELECT *, epoch_us(lead(time_position) OVER aircraft) - epoch_us(time_position) AS micros,
             lead(on_ground) OVER aircraft AS then_on_ground
      FROM stored_states
      WINDOW aircraft AS (PARTITION BY icao24 ORDER BY time_position))
GROUP BY icao24, event_date
