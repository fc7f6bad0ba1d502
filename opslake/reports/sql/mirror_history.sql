SELECT server_name, instance_name AS database_name, ts,
       max(value) FILTER (counter_name = 'Log Send Queue KB') AS unsent_kb,
       max(value) FILTER (counter_name = 'Redo Queue KB') AS unrestored_kb
FROM perf_counters
WHERE counter_name IN ('Log Send Queue KB', 'Redo Queue KB')
    AND ts BETWEEN '2025-03-15 22:00:00' AND '2025-03-16 00:00:00'
GROUP BY ALL
