SELECT source, source_job_id, run_id, extracted_at, record_sha256, record_json,
       count(*) OVER posting AS sightings, count(DISTINCT record_sha256) OVER posting AS versions
FROM job_records SEMI JOIN manifests USING (source, run_id)
WHERE source_job_id IS NOT NULL
WINDOW posting AS (PARTITION BY source, source_job_id)
QUALIFY row_number() OVER (posting ORDER BY extracted_at DESC, run_id DESC, request_seq DESC, record_index DESC) = 1
