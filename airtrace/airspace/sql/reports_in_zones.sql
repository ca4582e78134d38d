-- By winding number, and with the border counted as inside.
WITH edges AS (
    SELECT zone_id, airport, priority, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b,
           list_min([c.lon FOR c IN ring]) AS west, list_max([c.lon FOR c IN ring]) AS east
    FROM airport_zones),
sides AS (
    SELECT *, (b.lon - a.lon) * (latitude - a.lat) - (b.lat - a.lat) * (longitude - a.lon) AS side
    FROM stored_states JOIN edges
      ON latitude BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
     AND longitude BETWEEN west AND east)
SELECT icao24, time_position, baro_altitude, velocity, zone_id, airport, priority
FROM sides
GROUP BY ALL
HAVING bool_or(side = 0 AND longitude BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon))
    OR count(*) FILTER (b.lat > latitude AND side > 0)
       <> count(*) FILTER (a.lat > latitude AND side < 0)
