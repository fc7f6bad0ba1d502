SELECT DISTINCT row_id, server_name, start_time, duration // 1000000 AS duration_seconds, duration,
       database_name, login_name, application_name, spid, text_data
FROM trace_rows
WHERE duration >= 1000000 AND contains(lower(text_data), 'select')
