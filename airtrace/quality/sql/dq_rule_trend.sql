SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, dataset, name,
       sum(passed)::BIGINT AS passed, sum(failed)::BIGINT AS failed,
       sum(failed) / nullif(sum(passed + failed), 0) AS failure_rate,
       count(DISTINCT event_id) AS event_count
FROM ${rule_entries}
GROUP BY ALL
