WITH
-- include: parsed_events
SELECT event_id, server_name, ts, event_name, TRY_CAST(field['file_id'] AS BIGINT) AS file_id,
       TRY_CAST(field['size'] AS BIGINT) AS size, TRY_CAST(field['duration'] AS BIGINT) AS duration,
       CASE WHEN event_name = 'file_read_completed' THEN field['sql_text'] END AS sql_text
FROM first_fields
WHERE event_name IN ('file_write_completed', 'databases_log_flush')
    OR (event_name = 'file_read_completed' AND file_id = 1)
