SELECT source, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start, count(*) AS attempts,
       count(*) FILTER (status = 429) AS rate_limited, count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status IS NULL) AS no_response, coalesce(sum(octet_length(body)), 0)::BIGINT AS bytes_received,
       max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY source, window_start
