SELECT source, count(run_id) AS records, count(DISTINCT source_job_id) AS distinct_jobs, count(DISTINCT run_id) AS runs
FROM feed_sources
LEFT JOIN (FROM job_records SEMI JOIN manifests USING (source, run_id)) USING (source)
WHERE kind IN ('cursor', 'array', 'counted', 'rss')
GROUP BY source
