WITH
-- include: parsed_events
SELECT event_id, server_name, ts, field['database_name'] AS database_name,
       TRY_CAST(field['file_id'] AS BIGINT) AS file_id,
       TRY_CAST(field['size_change_kb'] AS BIGINT) AS size_change_kb,
       field['username'] AS username, field['sql_text'] AS sql_text
FROM first_fields
WHERE event_name = 'database_file_size_change' AND lower(database_name) = 'sqlsize'
