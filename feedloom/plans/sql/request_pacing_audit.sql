WITH spaced AS (
    SELECT source, micros - lag(micros) OVER (PARTITION BY source ORDER BY micros) AS gap,
           count(*) OVER (PARTITION BY source ORDER BY micros RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_span
    FROM (SELECT DISTINCT source, run_id, seq, attempt, epoch_us(fetched_at) AS micros FROM fetch_log)
)
SELECT source, count(*) AS attempts, count(*) FILTER (gap < min_interval_ms::BIGINT * 1000) AS too_soon,
       min(gap) AS shortest_gap_us, max(in_span) AS peak_per_minute
FROM spaced JOIN feed_sources USING (source)
WHERE kind IN ('cursor', 'array', 'counted', 'rss')
GROUP BY source
