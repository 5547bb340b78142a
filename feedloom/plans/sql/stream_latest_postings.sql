SELECT source, source_job_id, run_id, extracted_at, record_sha256, committed_at
FROM job_records JOIN manifests USING (source, run_id)
WHERE source_job_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source, source_job_id ORDER BY extracted_at DESC, run_id DESC, request_seq DESC, record_index DESC) = 1
