SELECT *
FROM ${congestion_per_minute}
WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(time_position) FROM ${near_major_airports})
