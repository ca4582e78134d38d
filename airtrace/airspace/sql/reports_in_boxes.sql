SELECT report.*, airport
FROM stored_states AS report
JOIN airports ON report.latitude BETWEEN min_lat AND max_lat
             AND report.longitude BETWEEN min_lon AND max_lon
