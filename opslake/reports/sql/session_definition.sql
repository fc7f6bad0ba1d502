SELECT server_name, s.name AS session_name, e.package AS package_name, e.name AS event_name,
       e.predicate, a AS action_name, t.target_name
FROM fleet_servers, unnest(event_sessions) u1(s), unnest(s.events) u2(e), unnest(s.actions) u3(a),
     unnest(s.targets) u4(t)
WHERE lower(s.name) = 'database size' AND e IS NOT NULL AND a IS NOT NULL AND t IS NOT NULL
