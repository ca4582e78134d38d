WITH runs AS (
    SELECT pipeline_id, update_id, dataset, name, min(event_time) AS run_ts,
           sum(failed) AS failures, sum(passed + failed) AS seen
    FROM ${rule_entries}
    WHERE pipeline_id IS NOT NULL AND update_id IS NOT NULL
    GROUP BY ALL)
SELECT pipeline_id, update_id, dataset, name, run_ts, failures / nullif(seen, 0) AS failure_rate,
       sum(failures) OVER earlier / nullif(sum(seen) OVER earlier, 0) AS baseline_rate
FROM runs
WINDOW earlier AS (PARTITION BY pipeline_id, dataset, name ORDER BY run_ts, update_id
                   ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY failures * sum(seen) OVER earlier > 3 * sum(failures) OVER earlier * seen
