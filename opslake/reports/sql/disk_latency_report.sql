WITH
-- include: samples
SELECT server_name, counter_name, instance_name, ts::DATE AS day, count(*) AS samples,
       avg(micros) / 1000 AS mean_ms, max(micros) / 1000 AS peak_ms,
       sum(micros) >= 15000 * count(*) AS slow_on_average, max(micros) > 30000 AS slow_at_peak
FROM (SELECT *, round(value * 1000000)::HUGEINT AS micros FROM samples)
WHERE counter_name IN ('Avg. Disk sec/Read', 'Avg. Disk sec/Write')
GROUP BY ALL
