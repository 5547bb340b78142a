SELECT source, run_id,
       list({stage: stage, try_number: try_number, status: status, event_at: event_at} ORDER BY event_at, event_id)
           AS attempts,
       count(*) FILTER (status = 'up_for_retry') AS retries, count(*) FILTER (status = 'failed') AS failures,
       count(*) FILTER (status = 'skipped_already_committed') AS skips
FROM (SELECT DISTINCT * FROM stage_events)
GROUP BY source, run_id
