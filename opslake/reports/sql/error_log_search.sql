SELECT DISTINCT line_id, server_name, ts, error_number, severity, text
FROM error_log
WHERE archive = 0 AND kind = 1 AND contains(lower(text), 'starting')
    AND contains(lower(text), 'msdb')
