WITH scheduled AS (
    SELECT DISTINCT unnest(sources) AS source, run_id, run_after FROM ingest_runs
)
SELECT source, run_id, (run_after AT TIME ZONE 'UTC')::DATE AS ingestion_date, coalesce(responses, 0) AS archived_count,
       CASE WHEN status IS NOT NULL AND responses > 0 THEN 'validate' ELSE 'extract' END AS next_stage,
       EXISTS (
           FROM manifests JOIN ingest_runs AS later USING (run_id)
           WHERE manifests.source = scheduled.source
             AND (later.run_after, later.run_id) > (scheduled.run_after, scheduled.run_id)
       ) AS superseded
FROM scheduled ANTI JOIN manifests USING (source, run_id)
LEFT JOIN extractions USING (source, run_id)
LEFT JOIN (SELECT source, run_id, count(*) AS responses FROM archived_responses GROUP BY ALL) USING (source, run_id)
WHERE source IS NOT NULL AND status IS DISTINCT FROM 'not_modified'
