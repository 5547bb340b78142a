WITH limits (stage, minutes) AS (
    VALUES ('extract', 45), ('validate', 10), ('load_bronze', 15), ('commit_state', 5)
), starts AS (
    SELECT source, run_id, stage, try_number, min(event_at) AS started_at, started_at + to_minutes(minutes) AS deadline
    FROM stage_events JOIN limits USING (stage)
    WHERE status = 'running'
    GROUP BY source, run_id, stage, try_number, minutes
)
SELECT starts.*, min(event_at) FILTER (status <> 'running' AND event_at >= started_at) AS ended_at
FROM starts JOIN stage_events USING (source, run_id, stage, try_number)
GROUP BY ALL
HAVING coalesce(ended_at, (SELECT max(event_at) FROM stage_events)) > max(deadline)
