SELECT lag(source_time) OVER polls AS gap_start, source_time AS gap_end,
       gap_end - gap_start AS gap_seconds,
       (gap_seconds + 30) // 60 - 1 AS missed_polls,
       lag(aircraft) OVER polls AS aircraft_before, aircraft AS aircraft_after
FROM (SELECT source_time, count(DISTINCT icao24) AS aircraft FROM raw_states GROUP BY ALL)
WINDOW polls AS (ORDER BY source_time)
QUALIFY gap_seconds > 90
