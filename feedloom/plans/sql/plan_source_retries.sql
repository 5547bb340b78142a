WITH scheduled AS (
    SELECT DISTINCT unnest(sources) AS source, run_id FROM ingest_runs
), stages AS (
    SELECT *, unnest(['extract', 'validate', 'load_bronze', 'commit_state']) AS stage,
           unnest([1, 2, 3, 4]) AS place, unnest([3, 2, 3, 3]) AS allowance
    FROM scheduled WHERE source IS NOT NULL
), last_events AS (
    FROM stage_events
    QUALIFY row_number() OVER (PARTITION BY source, run_id, stage ORDER BY event_at DESC, event_id DESC) = 1
)
SELECT source, run_id, stage AS resume_stage, coalesce(status, 'not_started') AS last_status,
       coalesce(try_number, 0) AS tries, error_type,
       CASE WHEN error_type IN ('PermanentIngestionError', 'PermanentHttpError', 'InvalidCursorError', 'ValidationError')
            THEN 0 ELSE greatest(allowance - tries, 0) END AS tries_left,
       stage = 'extract' AS needs_fetch
FROM stages LEFT JOIN last_events USING (source, run_id, stage)
WHERE last_status NOT IN ('success', 'skipped_already_committed')
QUALIFY row_number() OVER (PARTITION BY source, run_id ORDER BY place) = 1
