WITH visible AS (
    SELECT source, kind FROM job_records SEMI JOIN manifests USING (source, run_id) LEFT JOIN feed_sources USING (source)
)
SELECT 'bronze_all' AS view_name, count(*) AS row_count FROM visible
UNION ALL
SELECT 'bronze_' || kind, count(source)
FROM (SELECT unnest(['cursor', 'array', 'counted', 'rss']) AS kind) LEFT JOIN visible USING (kind)
GROUP BY kind
UNION ALL SELECT 'bronze_manifests', count(*) FROM manifests
UNION ALL SELECT 'ingestion_state', count(*) FROM source_states
UNION ALL SELECT 'ingestion_metrics', count(DISTINCT (source, run_id)) FROM stage_events
UNION ALL SELECT 'ingestion_runs', count(*) FROM ingest_runs
