SELECT server_name, m.message_id, m.severity,
       CASE WHEN m.severity = 10 THEN 'information' WHEN m.severity BETWEEN 11 AND 16 THEN 'user'
            WHEN m.severity BETWEEN 17 AND 25 THEN 'system' END AS severity_class,
       m.description
FROM fleet_servers, unnest(messages) u(m)
WHERE contains(lower(m.description), 'shipping')
