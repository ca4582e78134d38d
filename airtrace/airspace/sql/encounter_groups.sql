WITH RECURSIVE links AS (
    SELECT window_start, unnest([icao24_a, icao24_b]) AS a, unnest([icao24_b, icao24_a]) AS b
    FROM ${close_encounters}),
reached AS (
    SELECT window_start, a AS icao24, a AS other FROM links
    UNION
    SELECT window_start, icao24, b FROM reached JOIN links USING (window_start) WHERE a = other)
SELECT *, count(*) OVER (PARTITION BY window_start, group_id) AS group_size
FROM (SELECT window_start, icao24, min(other) AS group_id FROM reached GROUP BY ALL)
