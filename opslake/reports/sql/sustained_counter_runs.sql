WITH
-- include: samples
, classified AS (
    SELECT *, CASE counter_name WHEN '% Processor Time' THEN value > 80
                                WHEN 'Processor Queue Length' THEN value >= 2 END AS is_high
    FROM samples
), numbered AS (
    SELECT *, sum((NOT is_high)::INT) OVER (
        PARTITION BY server_name, counter_name, instance_name ORDER BY ts) AS run
    FROM classified
)
SELECT server_name, counter_name, instance_name, min(ts) AS run_start, max(ts) AS run_end,
       count(*) AS samples, min(value) AS lowest, max(value) AS peak
FROM numbered WHERE is_high
GROUP BY server_name, counter_name, instance_name, run HAVING count(*) >= 3
