SELECT s.server_name, levels.severity::INT AS severity,
       (SELECT count(DISTINCT line_id) FROM error_log e
        WHERE e.server_name = s.server_name AND e.kind = 1 AND e.severity = levels.severity)
           AS lines_logged,
       if(list_contains([a.severity FOR a IN watching], levels.severity),
          'no_recipient', 'no_alert')
           AS gap
FROM (SELECT server_name,
             [a FOR a IN alerts IF a.enabled = 1 AND coalesce(a.message_id, 0) <= 0] AS watching
      FROM fleet_servers) s, range(17, 26) levels(severity)
WHERE list_contains([a.severity FOR a IN watching
                     IF list_contains([r.enabled FOR r IN a.recipients], 1)], levels.severity)
    IS NOT TRUE
