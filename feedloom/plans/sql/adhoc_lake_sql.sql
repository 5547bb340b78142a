SELECT source, count(*) AS records, count(DISTINCT source_job_id) AS distinct_jobs,
       max(ingestion_date) AS last_ingested, status, state_version
FROM job_records SEMI JOIN manifests USING (source, run_id)
LEFT JOIN source_states USING (source)
GROUP BY source, status, state_version
