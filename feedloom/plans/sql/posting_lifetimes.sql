WITH listings AS (
    SELECT DISTINCT source, source_job_id, run_after,
           dense_rank() OVER (PARTITION BY source ORDER BY run_after, run_id) AS snapshot
    FROM job_records SEMI JOIN manifests USING (source, run_id)
    JOIN feed_sources USING (source) JOIN ingest_runs USING (run_id)
    WHERE kind IN ('counted', 'rss')
), stretches AS (
    SELECT *, snapshot - row_number() OVER (PARTITION BY source, source_job_id ORDER BY snapshot) AS stretch
    FROM listings
    WHERE source_job_id IS NOT NULL
), postings AS (
    SELECT source, source_job_id, min(run_after) AS listed_at, max(snapshot) AS last_snapshot,
           count(*) AS snapshots, count(DISTINCT stretch) - 1 AS relistings
    FROM stretches
    GROUP BY source, source_job_id
)
SELECT source, source_job_id, listed_at,
       (SELECT min(run_after) FROM listings WHERE source = postings.source AND snapshot > last_snapshot) AS removed_at,
       snapshots, relistings
FROM postings
