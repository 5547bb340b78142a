WITH tries AS (
    SELECT source, stage,
           (epoch_us(max(event_at) FILTER (status <> 'running'))
            - epoch_us(min(event_at) FILTER (status = 'running'))) / 1e6 AS seconds
    FROM stage_events
    GROUP BY source, run_id, stage, try_number
), limits (stage, minutes) AS (
    VALUES ('extract', 45), ('validate', 10), ('load_bronze', 15), ('commit_state', 5)
)
SELECT source, stage, count(*) AS tries, count(*) FILTER (seconds >= 0) AS timed_tries,
       avg(seconds) FILTER (seconds >= 0) AS mean_seconds, max(seconds) FILTER (seconds >= 0) AS max_seconds,
       count(*) FILTER (seconds > minutes * 60) AS over_limit
FROM tries LEFT JOIN limits USING (stage)
GROUP BY source, stage
