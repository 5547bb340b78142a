WITH sightings AS (
    SELECT source, run_id, row_number() OVER (PARTITION BY source, source_job_id ORDER BY committed_at, run_id) AS nth
    FROM (SELECT DISTINCT source, run_id, source_job_id FROM job_records WHERE source_job_id IS NOT NULL)
    JOIN manifests USING (source, run_id)
)
SELECT source, run_id, count(*) FILTER (nth = 1) AS new_records, count(*) FILTER (nth > 1) AS previously_seen_records
FROM manifests LEFT JOIN sightings USING (source, run_id)
GROUP BY source, run_id
