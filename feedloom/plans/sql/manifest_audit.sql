SELECT source, run_id, records_written, count(record_index) AS rows_found,
       CASE rows_found WHEN records_written THEN 'ok' WHEN 0 THEN 'records_missing' ELSE 'count_differs' END AS verdict
FROM manifests LEFT JOIN job_records USING (source, run_id)
GROUP BY source, run_id, records_written
