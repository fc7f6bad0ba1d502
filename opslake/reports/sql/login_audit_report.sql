SELECT DISTINCT row_id, server_name, event_class, text_data, application_name, nt_user_name,
       login_name, spid, binary_data
FROM trace_rows
WHERE lower(login_name) = 'tom' AND contains(lower(text_data), 'delete')
