SELECT source, run_id, request_seq, record_index, source_job_id
FROM job_records SEMI JOIN manifests USING (source, run_id)
WHERE run_id = (SELECT run_id FROM manifests ORDER BY committed_at DESC, run_id DESC LIMIT 1)
