WITH
-- include: samples
, batch_rates AS (
    SELECT server_name, ts, max(value) AS rate FROM samples
    WHERE counter_name = 'Batch Requests/sec' GROUP BY ALL HAVING rate > 0
)
SELECT server_name, counter_name, instance_name, ts, value, CASE
    WHEN counter_name = '% Processor Time' AND value >= 90 THEN 'cpu_bottleneck'
    WHEN counter_name = 'Buffer cache hit ratio' AND value < 90 THEN 'low_cache_hits'
    WHEN counter_name = 'Page life expectancy' AND value < 300 THEN 'short_page_life'
    WHEN counter_name = 'Lock Waits/sec' AND value > 0 THEN 'lock_waits'
    WHEN counter_name = 'Processes blocked' AND value > 0 THEN 'blocked_processes'
    WHEN counter_name = 'SQL Compilations/sec' AND 10 * value > rate THEN 'many_compilations'
    WHEN counter_name = 'Page Splits/sec' AND 5 * value >= rate THEN 'many_page_splits' END AS rule
FROM samples LEFT JOIN batch_rates USING (server_name, ts)
WHERE rule IS NOT NULL
