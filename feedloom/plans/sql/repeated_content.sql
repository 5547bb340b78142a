WITH copies AS (
    SELECT source, strlen(record_json) AS size,
           row_number() OVER (PARTITION BY source, record_sha256 ORDER BY strlen(record_json)) > 1 AS is_repeat
    FROM job_records SEMI JOIN manifests USING (source, run_id)
)
SELECT source, count(*) AS records, count(*) FILTER (is_repeat) AS repeated_records, sum(size)::BIGINT AS bytes,
       coalesce(sum(size) FILTER (is_repeat), 0)::BIGINT AS repeated_bytes
FROM copies
GROUP BY source
