WITH days AS (
    SELECT source, ingestion_date, max(records_written) AS records
    FROM manifests JOIN feed_sources USING (source)
    WHERE ingest_mode = 'snapshot' AND kind IN ('cursor', 'array', 'counted', 'rss')
    GROUP BY source, ingestion_date
), compared AS (
    SELECT today.*, avg(earlier.records) AS usual_records
    FROM days AS today JOIN days AS earlier
      ON earlier.source = today.source AND today.ingestion_date - earlier.ingestion_date BETWEEN 1 AND 7
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *, CASE WHEN records < usual_records THEN 'shrank' ELSE 'grew' END AS jump
FROM compared
WHERE records * 1.5 < usual_records OR records > usual_records * 1.5
