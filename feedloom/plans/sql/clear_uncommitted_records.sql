WITH kept AS (
    SELECT DISTINCT source, source_job_id, true AS is_kept FROM job_records SEMI JOIN manifests USING (source, run_id)
)
SELECT source, run_id, count(*) AS rows_removed, count(DISTINCT source_job_id) AS distinct_ids,
       count(DISTINCT source_job_id) FILTER (is_kept IS NULL) AS ids_lost
FROM job_records ANTI JOIN manifests USING (source, run_id)
LEFT JOIN kept USING (source, source_job_id)
GROUP BY source, run_id
