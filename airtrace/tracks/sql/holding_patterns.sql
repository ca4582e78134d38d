WITH turns AS (
    SELECT icao24, callsign, time_position,
           CASE WHEN time_position <= lag(time_position) OVER track + INTERVAL 120 SECOND
                THEN ((true_track - lag(true_track) OVER track + 180) % 360 + 360) % 360 - 180
                ELSE 0 END AS turn
    FROM stored_states
    WHERE trim(callsign, ' ') <> '' AND NOT on_ground AND true_track IS NOT NULL
    WINDOW track AS (PARTITION BY icao24, callsign ORDER BY time_position))
SELECT icao24, callsign, min(time_position) AS first_ts, max(time_position) AS last_ts,
       count(*) AS circling_reports, max(net_turn) AS max_turn
FROM (SELECT *, round(abs(sum(turn) OVER (
          PARTITION BY icao24, callsign ORDER BY epoch_us(time_position) RANGE 600000000 PRECEDING
      )), 3) AS net_turn FROM turns)
WHERE net_turn >= 360
GROUP BY icao24, callsign
