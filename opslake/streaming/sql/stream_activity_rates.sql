WITH
-- include: parsed_events
SELECT server_name, time_bucket(INTERVAL 10 SECOND, ts) AS window_start, count(*) AS event_count,
       count(*) FILTER (event_name IN ('rpc_completed', 'sql_batch_completed')) / 10
           AS requests_per_second,
       count(*) FILTER (event_name = 'wait_info') / 10 AS waits_per_second,
       coalesce(sum(TRY_CAST(field['size'] AS BIGINT))
           FILTER (event_name IN ('file_read_completed', 'file_write_completed')), 0) / 1048576 / 10
           AS io_mb_per_second
FROM first_fields GROUP BY ALL
