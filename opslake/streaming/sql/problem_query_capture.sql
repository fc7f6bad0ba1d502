WITH
-- include: parsed_events
SELECT event_id, server_name, local_ts AS actual_time, wide.* EXCLUDE (event_id)
FROM events JOIN (
    PIVOT greatest_fields
    ON name IN ('duration', 'logical_reads', 'row_count', 'sql_text', 'client_app_name', 'username',
                'client_hostname', 'session_nt_username', 'attach_activity_id')
    USING max(value)) wide USING (event_id)
WHERE event_name = 'sql_statement_completed' AND TRY_CAST(duration AS BIGINT) > 1000
    AND lower(client_hostname) = 'ws-0007'
