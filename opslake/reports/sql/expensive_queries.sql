WITH totals AS (
    SELECT server_name, sql_handle, text, sum(s.executions) AS executions, sum(s.cpu_us) AS cpu_us,
           sum(s.reads) AS reads, sum(s.writes) AS writes,
           sum(s.elapsed_us) // nullif(sum(s.executions), 0) AS mean_duration_us
    FROM plan_cache, unnest(statements) u(s) GROUP BY ALL
)
SELECT server_name, metric,
       row_number() OVER (
           PARTITION BY server_name, metric ORDER BY metric_value DESC, sql_handle)::INT
               AS position,
       sql_handle, metric_value::BIGINT AS metric_value, text
FROM totals
    UNPIVOT (metric_value FOR metric IN (executions, cpu_us, reads, writes, mean_duration_us))
QUALIFY position <= 5
