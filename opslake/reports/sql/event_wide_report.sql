WITH
-- include: parsed_events
SELECT event_id, server_name, local_ts AS actual_time, event_name AS event_type,
       max(value) FILTER (name = 'duration') AS duration,
       max(value) FILTER (name = 'attach_activity_id') AS attach_activity_id,
       coalesce(list_sort(list(name || '=' || value)
           FILTER (value IS NOT NULL AND name <> 'tsql_stack')), []) AS cells,
       (SELECT count(DISTINCT name) FROM fields WHERE name <> 'tsql_stack')::INT AS field_columns
FROM events JOIN greatest_fields USING (event_id)
GROUP BY event_id, server_name, local_ts, event_name
