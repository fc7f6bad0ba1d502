SELECT server_name, captured_at, lower(c.client_net_address) AS client_net_address,
       lower(program_name) AS program_name, lower(host_name) AS host_name,
       count(*) AS connection_count
FROM (SELECT DISTINCT * FROM session_samples), unnest(connections) u(c)
WHERE c IS NOT NULL
GROUP BY ALL
