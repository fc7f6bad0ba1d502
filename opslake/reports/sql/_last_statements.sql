sessions AS (SELECT DISTINCT * FROM session_samples),
last_statements AS (
    SELECT s.*, p.text
    FROM (SELECT *, unnest(connections) AS connection FROM sessions) s
    JOIN plan_cache p
        ON p.server_name = s.server_name AND p.sql_handle = s.connection.most_recent_sql_handle
)
