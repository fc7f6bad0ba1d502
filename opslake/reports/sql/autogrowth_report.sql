SELECT row_id, server_name AS sql_instance, database_name, file_name AS logical_file_name,
       duration // 1000 AS duration_ms,
       strftime(t.start_time, '%b ') || lpad(strftime(t.start_time, '%-d'), 2, ' ')
           || strftime(t.start_time, ' %Y ') || lpad(strftime(t.start_time, '%-I'), 2, ' ')
           || strftime(t.start_time, ':%M%p') AS start_time,
       round(integer_data * 0.0078125, 2)::DECIMAL(19, 2) AS change_in_size_mb
FROM (SELECT DISTINCT * FROM trace_rows) t
WHERE event_class BETWEEN 92 AND 95 AND lower(database_name) IN ('auto', 'auto2')
