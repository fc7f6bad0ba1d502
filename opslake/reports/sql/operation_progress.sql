WITH running AS (
    SELECT DISTINCT server_name, captured_at, session_id, request.command, request.percent_complete,
           request.total_elapsed_time::HUGEINT AS spent,
           request.estimated_completion_time::HUGEINT AS remaining
    FROM session_samples
    WHERE lower(request.command) IN ('restore verifyon', 'restore database', 'backup database',
        'restore log', 'backup log', 'restore headeron', 'dbccfilescompact')
)
SELECT server_name, captured_at, session_id, command,
       TRY_CAST(percent_complete::VARCHAR AS DECIMAL(10, 2)) AS percent_complete,
       TRY_CAST((spent + sign(spent) * 300) // 600 * 0.01 AS DECIMAL(10, 2)) AS minutes_elapsed,
       strftime(captured_at + to_milliseconds(remaining), '%Y-%m-%d %H:%M:%S') AS estimated_finish,
       TRY_CAST((remaining + sign(remaining) * 300) // 600 * 0.01 AS DECIMAL(10, 2))
           AS minutes_left,
       TRY_CAST((remaining + sign(remaining) * 18000) // 36000 * 0.01 AS DECIMAL(10, 2))
           AS hours_left
FROM running
