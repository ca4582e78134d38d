WITH RECURSIVE grounded AS (
    SELECT *, [floor(latitude * 100)::INT, floor(longitude * 100)::INT] AS cell
    FROM ${reports_with_airport}
    WHERE on_ground),
cells AS (SELECT DISTINCT cell FROM grounded),
touching AS (
    SELECT a.cell AS a, b.cell AS b
    FROM cells AS a JOIN cells AS b
      ON b.cell[1] BETWEEN a.cell[1] - 1 AND a.cell[1] + 1 AND abs(a.cell[2] - b.cell[2]) <= 1),
reached AS (
    SELECT cell, cell AS other FROM cells
    UNION
    SELECT cell, b FROM reached JOIN touching ON a = other)
SELECT smallest[1] AS lat_cell, smallest[2] AS lon_cell, count(DISTINCT cell) AS cell_count,
       count(*) AS report_count, count(DISTINCT icao24) AS aircraft_count,
       min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon, min(airport) AS airport
FROM grounded JOIN (SELECT cell, min(other) AS smallest FROM reached GROUP BY cell) USING (cell)
GROUP BY smallest
