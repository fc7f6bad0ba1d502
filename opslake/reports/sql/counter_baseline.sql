WITH
-- include: samples
, baseline AS (
    SELECT server_name, counter_name, instance_name, count(*) AS baseline_samples,
           avg(value) AS baseline_mean, max(value) AS baseline_peak
    FROM samples
    WHERE ts >= '2025-03-02' AND ts < '2025-03-09' AND NOT starts_with(counter_name, 'File ')
    GROUP BY ALL
)
SELECT *, value / nullif(baseline_mean, 0) AS ratio_to_mean, value > baseline_peak AS above_peak
FROM samples JOIN baseline USING (server_name, counter_name, instance_name)
WHERE ts >= '2025-03-09'
