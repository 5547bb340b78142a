WITH contexts AS (
    SELECT source, source_job_id, CASE WHEN json_valid(request_context) THEN request_context END AS context
    FROM job_records SEMI JOIN manifests USING (source, run_id)
    WHERE source IN (SELECT source FROM feed_sources WHERE kind = 'rss')
), listed AS (
    SELECT source, source_job_id,
           CASE WHEN json_type(context, '$.feed') = 'VARCHAR' THEN context ->> 'feed' ELSE '' END AS feed
    FROM contexts
), marked AS (
    SELECT *, EXISTS (
        FROM listed AS other
        WHERE other.source = listed.source AND other.source_job_id = listed.source_job_id
          AND other.feed NOT IN ('', listed.feed)
    ) AS is_shared
    FROM listed
)
SELECT source, feed, count(*) AS records, count(DISTINCT source_job_id) AS distinct_jobs,
       count(DISTINCT source_job_id) FILTER (is_shared) AS shared_jobs
FROM marked
GROUP BY source, feed
