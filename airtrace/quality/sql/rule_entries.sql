SELECT event_id, event_time, origin.pipeline_id, origin.update_id, entry.dataset, entry.name,
       coalesce(entry.passed, 0) AS passed, coalesce(entry.failed, 0) AS failed
FROM (SELECT *, unnest(expectations) AS entry
      FROM (SELECT DISTINCT * FROM event_log WHERE event_type = 'flow_progress'))
WHERE entry.dataset IS NOT NULL AND entry.name IS NOT NULL
