WITH held AS (
    SELECT server_name, epoch_us(ts) AS since,
           lead(epoch_us(ts)) OVER (
               PARTITION BY server_name, counter_name, instance_name ORDER BY ts) AS until,
           CASE WHEN counter_name = '% Processor Time' AND value >= 90 THEN 'cpu'
                WHEN counter_name = 'Page life expectancy' AND value < 300 THEN 'memory'
                WHEN counter_name = 'Buffer cache hit ratio' AND value < 90 THEN 'memory'
                WHEN counter_name IN ('Avg. Disk sec/Read', 'Avg. Disk sec/Write')
                    AND value > 0.03 THEN 'disk'
                WHEN counter_name = 'Processes blocked' AND value > 0 THEN 'locks' END AS resource
    FROM (SELECT DISTINCT * FROM perf_counters) WHERE isfinite(value)
), steps AS (
    SELECT server_name, resource, unnest([since, until]) AS since, unnest([1, -1]) AS step
    FROM held WHERE resource IS NOT NULL AND until IS NOT NULL
), strained AS (
    SELECT server_name, resource, since, lead(since) OVER in_time AS until
    FROM steps WINDOW in_time AS (PARTITION BY server_name, resource ORDER BY since)
    QUALIFY sum(step) OVER in_time > 0 AND until > since
), running AS (
    SELECT DISTINCT row_id, server_name, lower(application_name) AS application_name,
           lower(login_name) AS login_name, epoch_us(start_time) AS began, began + duration AS ended
    FROM trace_rows WHERE event_class IN (10, 12, 41) AND duration > 0
), clients AS (
    SELECT server_name, resource, application_name, login_name,
           count(DISTINCT row_id) AS statements,
           sum(least(ended, until) - greatest(began, since))::BIGINT AS strained_us
    FROM running JOIN strained USING (server_name) WHERE began < until AND ended > since
    GROUP BY ALL
)
SELECT *, strained_us / sum(strained_us) OVER (PARTITION BY server_name, resource) AS share
FROM clients
