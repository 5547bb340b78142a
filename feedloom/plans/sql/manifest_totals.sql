SELECT source, count(*) AS runs, count(*) FILTER (try_number > 1) AS retried_runs,
       sum(records_written)::BIGINT AS records_written, sum(request_count)::BIGINT AS request_count,
       sum(coalesce(files.records_bytes, 0) + coalesce(files.responses_bytes, 0)
           + coalesce(files.manifest_bytes, 0))::BIGINT AS bytes_written,
       min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
       last(run_id ORDER BY committed_at, run_id) AS last_run_id
FROM manifests
GROUP BY source
