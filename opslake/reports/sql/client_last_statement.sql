WITH
-- include: last_statements
SELECT server_name, captured_at, session_id, program_name, connection.client_net_address,
       host_name, text
FROM last_statements
WHERE starts_with(lower(program_name), 'management studio')
