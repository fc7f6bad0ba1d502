WITH
-- include: parsed_events
SELECT event_id, server_name, ts, event_name, TRY_CAST(field['duration'] AS BIGINT) AS duration,
       field['sql_text'] AS sql_text, field['client_app_name'] AS client_app_name,
       field['username'] AS username, field['client_hostname'] AS client_hostname,
       field['session_nt_username'] AS session_nt_username
FROM first_fields
WHERE lower(client_hostname) <> 'a' AND duration > MAP {
    'rpc_completed': 1000, 'sql_statement_completed': 1000, 'module_end': 1000000}[event_name]
