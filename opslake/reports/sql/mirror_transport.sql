WITH listening AS (
    SELECT server_name, e.name AS endpoint_name, e.protocol_desc, e.state_desc AS endpoint_state,
           e.role_desc
    FROM fleet_servers, unnest(endpoints) u(e) WHERE e IS NOT NULL
), connected AS (
    SELECT server_name, c.state_desc AS connection_state, c.principal_name, c.connect_time,
           c.total_bytes_sent, c.total_bytes_received
    FROM fleet_servers, unnest(mirror_connections) u(c) WHERE c IS NOT NULL
)
SELECT * FROM listening FULL JOIN connected USING (server_name)
