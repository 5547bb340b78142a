WITH failures AS (
    SELECT source, run_id, stage,
           left(coalesce(error_message, 'task failed without an exception (killed or timed out)'), 2000) AS message
    FROM stage_events AS event LEFT JOIN source_states USING (source)
    WHERE event.status = 'failed' AND (updated_at IS NULL OR event_at > updated_at)
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY event_at DESC, event_id DESC) = 1
)
SELECT source, CASE WHEN run_id IS NOT NULL THEN 'failed' ELSE coalesce(status, 'never_run') END AS status,
       coalesce(state_version, 0) AS state_version, last_successful_run_id, coalesce(incremental, '{}') AS incremental,
       coalesce(message, last_error) AS last_error, run_id AS error_run_id, stage AS error_stage
FROM feed_sources LEFT JOIN source_states USING (source) LEFT JOIN failures USING (source)
WHERE kind IN ('cursor', 'array', 'counted', 'rss')
