SELECT row_id, server_name, database_name, event_class, start_time,
       dense_rank() OVER (PARTITION BY server_name ORDER BY start_time DESC NULLS LAST)
           AS moment_rank,
       (moment_rank % 2)::INT AS band,
       regexp_replace(trace_file, '\\[^\\]*$', '') || '\log.trc' AS base_trace_file
FROM (SELECT DISTINCT * FROM trace_rows)
WHERE event_class BETWEEN 92 AND 95
