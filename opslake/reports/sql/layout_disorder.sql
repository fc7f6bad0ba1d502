WITH ranges AS (
    SELECT server_name, trace_file, min(start_time) AS low, max(start_time) AS high
    FROM trace_rows WHERE start_time IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT server_name, low < max(high) OVER (
        PARTITION BY server_name ORDER BY low, high, trace_file
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS crosses
    FROM ranges
)
SELECT server_name, count(*) AS files, count(*) FILTER (crosses) AS overlapping_files,
       100.0::DOUBLE * overlapping_files / files AS disorder_percent,
       CASE WHEN disorder_percent > 30 THEN 'REBUILD' WHEN disorder_percent > 5 THEN 'REORGANIZE'
            ELSE 'NONE' END AS advice
FROM marked GROUP BY server_name
