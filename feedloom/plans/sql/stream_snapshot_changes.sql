WITH polls AS (
    SELECT DISTINCT source, coalesce(feed, '') AS feed, fetched_at, run_id, seq, attempt,
           sha256(coalesce(body, ''::BLOB)) AS digest
    FROM fetch_log JOIN feed_sources USING (source)
    WHERE status = 200 AND ingest_mode = 'snapshot' AND kind IN ('cursor', 'array', 'counted', 'rss')
), marked AS (
    SELECT *, row_number() OVER in_order AS place, digest IS DISTINCT FROM lag(digest) OVER in_order AS is_change
    FROM polls
    WINDOW in_order AS (PARTITION BY source, feed ORDER BY fetched_at, run_id, seq, attempt)
)
SELECT source, feed, count(*) AS polls, count(*) FILTER (is_change) AS changes,
       max(fetched_at) FILTER (is_change) AS last_changed_at, max_by(digest, place) AS current_sha256
FROM marked
GROUP BY source, feed
