WITH labelled AS (
    SELECT source, run_id, coalesce(status::VARCHAR, error_name, 'Unknown') AS label, count(*) AS attempts,
           count(*) FILTER (attempt > 1) AS retries, coalesce(sum(octet_length(body)), 0) AS bytes
    FROM (SELECT DISTINCT * FROM fetch_log)
    GROUP BY ALL
)
SELECT source, run_id, sum(attempts)::BIGINT AS requests_made, sum(retries)::BIGINT AS retries,
       sum(bytes)::BIGINT AS bytes_received, list({label: label, attempts: attempts} ORDER BY label) AS status_counts
FROM labelled
GROUP BY source, run_id
