SELECT source, run_id, source_job_id, count(*) - 1 AS excess,
       count(DISTINCT record_sha256) AS contents, count(DISTINCT request_seq) AS responses
FROM job_records SEMI JOIN manifests USING (source, run_id)
WHERE source_job_id IS NOT NULL
GROUP BY source, run_id, source_job_id
HAVING count(*) > 1
