samples AS (SELECT DISTINCT * FROM perf_counters WHERE isfinite(value))
