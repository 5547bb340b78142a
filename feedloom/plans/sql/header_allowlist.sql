WITH entries AS (
    SELECT source, run_id, seq, attempt, unnest(headers) AS entry, generate_subscripts(headers, 1) AS place
    FROM fetch_log
)
SELECT source, run_id, seq, attempt, lower(entry.name) AS header_name, last(entry.value ORDER BY place) AS header_value
FROM entries
WHERE header_name IN ('age', 'cache-control', 'cf-cache-status', 'content-encoding', 'content-length', 'content-type',
                      'date', 'etag', 'expires', 'last-modified', 'retry-after')
   OR header_name LIKE 'x-ratelimit%' OR header_name LIKE 'ratelimit%'
GROUP BY source, run_id, seq, attempt, header_name
