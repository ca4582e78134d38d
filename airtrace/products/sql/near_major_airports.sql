SELECT stored_states.*, airport
FROM stored_states
JOIN (VALUES ('JFK', 40.6, 40.8, -74.2, -73.9), ('LHR', 51.1, 51.2, -0.6, 0.3),
             ('CDG', 49.0, 49.1, 2.4, 2.7), ('MAD', 40.3, 40.5, -3.7, -3.4)
     ) AS boxes(airport, south, north, west, east)
  ON latitude BETWEEN south AND north AND longitude BETWEEN west AND east
