WITH
-- include: firings
SELECT line_id, server_name, ts, alert.name AS alert_name, error_number, severity, r.operator_name,
       r.email_address, text
FROM firings, unnest(alert.recipients) u(r)
WHERE r.enabled = 1
