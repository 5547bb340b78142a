WITH good_runs AS (
    SELECT source, run_id, true AS good FROM manifests
    UNION SELECT source, run_id, true FROM extractions WHERE status = 'not_modified'
), due AS (
    SELECT source, run_id, good, count(good) OVER (PARTITION BY source ORDER BY run_after, run_id) AS streak
    FROM (SELECT DISTINCT unnest(sources) AS source, run_id, run_after FROM ingest_runs)
    LEFT JOIN good_runs USING (source, run_id)
    WHERE run_after <= (SELECT max(committed_at) FROM manifests)
), streaks AS (
    SELECT source, streak, count(*) AS runs, count(*) - count(good) AS missed, max(run_id) FILTER (good) AS good_run_id
    FROM due GROUP BY source, streak
), commits AS (
    SELECT source, epoch_us(max(max(committed_at)) OVER ()) - epoch_us(max(committed_at)) AS stale_micros
    FROM manifests GROUP BY source
)
SELECT source, coalesce(sum(runs), 0)::BIGINT AS due_runs, coalesce(max(streak), 0) AS good_runs,
       coalesce(max(missed), 0) AS longest_miss_streak, coalesce(max_by(missed, streak), 0) AS current_miss_streak,
       max_by(good_run_id, streak) AS last_good_run_id, max(stale_micros) // 1000000 AS stale_seconds
FROM feed_sources LEFT JOIN streaks USING (source) LEFT JOIN commits USING (source)
WHERE kind IN ('cursor', 'array', 'counted', 'rss')
GROUP BY source
