SELECT *
FROM ${zone_congestion}
WHERE window_start + INTERVAL 11 MINUTE <= (SELECT max(time_position) FROM ${reports_in_zones})
