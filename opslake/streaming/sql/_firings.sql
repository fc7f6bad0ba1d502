alerts AS (
    SELECT server_name, unnest(alerts) AS alert, generate_subscripts(alerts, 1) AS alert_number
    FROM fleet_servers
), firings AS (
    SELECT *, row_number() OVER (PARTITION BY server_name, alert_number ORDER BY ts, line_id)
        AS place
    FROM (SELECT DISTINCT * FROM error_log) JOIN alerts USING (server_name)
    WHERE kind = 1 AND alert.enabled = 1
        AND if(alert.message_id > 0, error_number = alert.message_id, severity = alert.severity)
)
