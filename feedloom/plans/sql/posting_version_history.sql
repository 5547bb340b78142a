WITH sightings AS (
    FROM job_records SEMI JOIN manifests USING (source, run_id)
    WHERE source_job_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source, source_job_id, run_id ORDER BY extracted_at DESC, request_seq DESC, record_index DESC) = 1
), marked AS (
    SELECT *, record_sha256 IS DISTINCT FROM lag(record_sha256) OVER in_order AS is_new
    FROM sightings
    WINDOW in_order AS (PARTITION BY source, source_job_id ORDER BY extracted_at, run_id)
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY source, source_job_id ORDER BY extracted_at, run_id)::INT
                  AS version_number
    FROM marked
)
SELECT source, source_job_id, version_number, record_sha256, min(extracted_at) AS valid_from,
       lead(min(extracted_at)) OVER (PARTITION BY source, source_job_id ORDER BY version_number) AS valid_to,
       max(extracted_at) AS last_seen_at, count(*) AS runs
FROM numbered
GROUP BY source, source_job_id, version_number, record_sha256
