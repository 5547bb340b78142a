SELECT * EXCLUDE (record_json)
FROM job_records SEMI JOIN manifests USING (source, run_id)
