WITH last_events AS (
    FROM run_events
    QUALIFY 1 = row_number() OVER (
        PARTITION BY batch_id, event_type ORDER BY event_at DESC, event_id DESC)
)
SELECT s.batch_id, s.run_date, s.event_at AS started_at, e.event_at AS ended_at,
       if(e.event_id IS NULL, 'started', e.status) AS status, e.message
FROM last_events s
LEFT JOIN last_events e
  ON e.batch_id = s.batch_id AND e.event_type = 'end'
 AND (e.event_at, e.event_id) > (s.event_at, s.event_id)
WHERE s.event_type = 'start'
