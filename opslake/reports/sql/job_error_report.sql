SELECT DISTINCT line_id, server_name, ts, if(kind = 3, 'history', 'error_detail') AS source,
       job_name, text AS message
FROM error_log JOIN fleet_servers USING (server_name)
WHERE kind IN (3, 4) AND contains(lower(text), 'operating system error')
    AND list_contains([lower(j.job_name) FOR j IN jobs IF j.category_id = 6], lower(job_name))
