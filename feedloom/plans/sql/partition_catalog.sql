WITH keyed AS (
    SELECT source, run_id,
           coalesce(nullif(trim(regexp_replace(run_id, '[^A-Za-z0-9._-]+', '_', 'g'), '_'), ''), 'run') AS run_slug,
           format('bronze/{}/ingestion_date={}/run_id={}/records.parquet', source, ingestion_date, run_slug) AS records_key,
           records_written
    FROM manifests
)
SELECT *, count(*) OVER (PARTITION BY records_key) > 1 AS clashes
FROM keyed
