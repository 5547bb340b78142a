SELECT source, source_job_id, first(run_id ORDER BY extracted_at, run_id) AS first_run_id,
       min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at, count(*) AS sightings
FROM job_records SEMI JOIN manifests USING (source, run_id)
WHERE source_job_id IS NOT NULL
GROUP BY source, source_job_id
