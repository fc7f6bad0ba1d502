WITH growths AS (
    SELECT server_name, database_id, file_name AS logical_name, count(*) AS growths,
           coalesce(sum(integer_data), 0) / 128 AS grown_mb,
           (coalesce(sum(duration), 0) // 1000)::BIGINT AS stalled_ms
    FROM (SELECT DISTINCT * FROM trace_rows) WHERE event_class IN (92, 93) GROUP BY ALL
), settings AS (
    SELECT server_name, database_id, logical_name, min(growth) AS growth,
           TRY_CAST(regexp_extract(min(growth), '^([0-9]+) MB$', 1) AS BIGINT) AS step_mb
    FROM (SELECT server_name, database_id, unnest(files, max_depth := 2) FROM database_catalog)
    GROUP BY ALL
)
SELECT server_name, database_id, name AS database_name, logical_name, growth, growths, grown_mb,
       stalled_ms,
       CASE WHEN ends_with(growth, '%') THEN 'use_fixed_step'
            WHEN step_mb < 64 THEN 'use_larger_step'
            WHEN step_mb >= 64 THEN 'presize'
            WHEN lower(growth) = 'none' THEN 'enable_growth'
            ELSE 'check_setting' END AS advice
FROM growths LEFT JOIN settings USING (server_name, database_id, logical_name)
LEFT JOIN database_catalog USING (server_name, database_id)
