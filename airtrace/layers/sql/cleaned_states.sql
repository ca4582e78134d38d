SELECT *
FROM ${first_arrivals}
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
  AND coalesce(baro_altitude, 0) >= -1000 AND coalesce(velocity, 0) >= 0
