SELECT source, ingestion_date, count(*) AS records, count(DISTINCT source_job_id) AS distinct_jobs
FROM job_records SEMI JOIN manifests USING (source, run_id)
WHERE ingestion_date = (SELECT max(ingestion_date) - 1 FROM manifests)
GROUP BY source, ingestion_date
