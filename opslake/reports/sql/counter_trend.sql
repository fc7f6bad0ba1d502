WITH
-- include: samples
SELECT server_name, counter_name, instance_name, count(*) AS samples,
       CASE WHEN abs(regr_slope(value, days)) < 1e-9 THEN 0 ELSE regr_slope(value, days) END
           AS slope_per_day,
       regr_intercept(value, days) AS forecast
FROM (SELECT *, date_diff('microsecond', TIMESTAMP '2025-03-23', ts) / 86400e6 AS days FROM samples)
WHERE counter_name IN ('% Processor Time', 'Batch Requests/sec', 'Page life expectancy')
GROUP BY ALL HAVING count(*) >= 2
