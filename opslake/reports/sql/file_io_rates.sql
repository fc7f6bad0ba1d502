WITH
-- include: samples
, readings AS (
    SELECT server_name, instance_name, ts,
           max(value) FILTER (counter_name = 'File Bytes Read') AS bytes_read,
           max(value) FILTER (counter_name = 'File Bytes Written') AS bytes_written,
           max(value) FILTER (counter_name = 'File IOs') AS ios,
           max(value) FILTER (counter_name = 'File Stall ms') AS stall
    FROM samples GROUP BY ALL
), increases AS (
    SELECT server_name, instance_name, ts,
           date_diff('microsecond', lag(ts) OVER file, ts) / 1e6 AS interval_seconds,
           bytes_read - lag(bytes_read) OVER file AS more_read,
           bytes_written - lag(bytes_written) OVER file AS more_written,
           ios - lag(ios) OVER file AS more_ios, stall - lag(stall) OVER file AS more_stall
    FROM readings WHERE bytes_read + bytes_written + ios + stall IS NOT NULL
    WINDOW file AS (PARTITION BY server_name, instance_name ORDER BY ts)
)
SELECT server_name, instance_name, ts, interval_seconds,
       more_read / 1048576 / interval_seconds AS read_mb_per_second,
       more_written / 1048576 / interval_seconds AS written_mb_per_second,
       more_stall / nullif(more_ios, 0) AS response_ms
FROM increases WHERE least(more_read, more_written, more_ios, more_stall) >= 0
