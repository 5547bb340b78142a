WITH sightings AS (
    SELECT source, source_job_id,
           {extracted_at: extracted_at, run_id: run_id, seq: request_seq, place: record_index, sha256: record_sha256}
               AS sighting,
           committed_at > (SELECT max(committed_at) - INTERVAL 168 HOUR FROM manifests) AS in_batch
    FROM job_records JOIN manifests USING (source, run_id)
    WHERE source_job_id IS NOT NULL
), sides AS (
    SELECT source, source_job_id, max(sighting) AS survivor,
           max(sighting) FILTER (NOT in_batch) AS target, max(sighting) FILTER (in_batch) AS batch
    FROM sightings
    GROUP BY source, source_job_id
)
SELECT source, source_job_id,
       CASE WHEN target IS NULL THEN 'inserted' WHEN batch IS NULL THEN 'kept' WHEN batch < target THEN 'stale'
            WHEN batch.sha256 <> target.sha256 THEN 'updated' ELSE 'confirmed' END AS merge_action,
       survivor.run_id AS run_id, survivor.extracted_at AS extracted_at, survivor.sha256 AS record_sha256
FROM sides
