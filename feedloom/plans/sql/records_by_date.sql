SELECT source, ingestion_date, count(*) AS records, count(DISTINCT run_id) AS runs
FROM job_records SEMI JOIN manifests USING (source, run_id)
GROUP BY source, ingestion_date
