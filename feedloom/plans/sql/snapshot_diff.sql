WITH snapshots AS (
    SELECT source, kind, run_id, run_after, list_distinct(list(source_job_id)) AS ids
    FROM job_records SEMI JOIN manifests USING (source, run_id)
    JOIN feed_sources USING (source) JOIN ingest_runs USING (run_id)
    WHERE ingest_mode = 'snapshot' AND kind IN ('cursor', 'array', 'counted', 'rss')
    GROUP BY ALL
), pairs AS (
    SELECT *, lag(run_id) OVER in_order AS previous_run_id, lag(ids) OVER in_order AS previous_ids
    FROM snapshots
    WINDOW in_order AS (PARTITION BY source ORDER BY run_after, run_id)
)
SELECT source, run_id, source_job_id, previous_run_id,
       CASE WHEN list_contains(ids, source_job_id) THEN 'added'
            WHEN kind = 'array' THEN 'left_window' ELSE 'removed' END AS change_kind
FROM (SELECT *, unnest(ids || previous_ids) AS source_job_id FROM pairs WHERE previous_run_id IS NOT NULL)
WHERE list_contains(ids, source_job_id) <> list_contains(previous_ids, source_job_id)
