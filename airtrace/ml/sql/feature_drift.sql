WITH binned AS (
    SELECT time_bucket(INTERVAL 1 HOUR, feature_ts) AS hour_start,
           unnest(['max_velocity', 'max_altitude', 'position_count']) AS feature_name,
           floor(unnest([max_velocity / 25, max_altitude / 1000, position_count])) AS bin
    FROM ${flight_features}),
counts AS (SELECT *, count(*) AS n FROM binned WHERE bin IS NOT NULL GROUP BY ALL),
hours AS (SELECT hour_start, feature_name, sum(n)::BIGINT AS value_count FROM counts GROUP BY ALL),
overall AS (
    SELECT feature_name, bin, sum(n) / sum(sum(n)) OVER (PARTITION BY feature_name) AS share
    FROM counts
    GROUP BY feature_name, bin)
SELECT hour_start, feature_name, value_count,
       sum(abs(coalesce(n, 0) / value_count - share)) / 2 AS drift
FROM hours JOIN overall USING (feature_name) LEFT JOIN counts USING (hour_start, feature_name, bin)
GROUP BY ALL
