SELECT *, 1 + count(*) FILTER (step_seconds > 600)
              OVER (PARTITION BY icao24 ORDER BY time_position) AS leg_number
FROM ${steps}
