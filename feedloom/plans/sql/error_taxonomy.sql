WITH failures AS (
    SELECT DISTINCT event_id, event_at, source, stage, status, coalesce(error_type, 'Unknown') AS error_type,
           left(coalesce(error_message, 'task failed without an exception (killed or timed out)'), 2000) AS message,
           EXISTS (
               FROM stage_events AS later
               WHERE later.source = event.source AND later.run_id = event.run_id AND later.stage = event.stage
                 AND later.status = 'success' AND (later.event_at, later.event_id) > (event.event_at, event.event_id)
           ) AS was_recovered
    FROM stage_events AS event
    WHERE status IN ('failed', 'up_for_retry')
)
SELECT source, stage, error_type,
       error_type NOT IN ('PermanentIngestionError', 'PermanentHttpError', 'InvalidCursorError', 'ValidationError')
           AS retryable,
       count(*) AS errors, count(*) FILTER (status = 'failed') AS final_failures,
       count(*) FILTER (was_recovered) AS recovered, last(message ORDER BY event_at, event_id) AS last_message
FROM failures
GROUP BY source, stage, error_type
