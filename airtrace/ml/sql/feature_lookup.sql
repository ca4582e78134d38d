SELECT label.*, features.* EXCLUDE (icao24)
FROM flight_labels AS label
ASOF LEFT JOIN ${flight_features} AS features
  ON label.icao24 = features.icao24 AND label_ts >= feature_ts + INTERVAL 5 MINUTE
