WITH events AS (
    SELECT server_name, e, m FROM fleet_servers, unnest(trace_events) u1(e), unnest(e.mapped) u2(m)
    WHERE m IS NOT NULL
), matching AS (
    SELECT server_name, c, [a FOR a IN c.xe_actions IF a IS NOT NULL] AS actions
    FROM fleet_servers, unnest(trace_columns) u(c)
    WHERE contains(lower(c.name), 'completed')
)
SELECT DISTINCT server_name, e.trace_event_id, e.name AS event_class, m.package_name,
       m.xe_event_name, c.trace_column_id, c.name AS trace_column,
       unnest(CASE WHEN len(actions) > 0 THEN actions ELSE [NULL] END) AS xe_action_name
FROM events JOIN matching USING (server_name)
WHERE list_contains(e.column_ids, c.trace_column_id)
