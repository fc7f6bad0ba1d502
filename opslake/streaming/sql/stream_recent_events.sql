SELECT server_name, (row_number() OVER newest_first)::INT AS position, event_id, ts, event_name,
       strlen(event_data) AS size_bytes,
       (sum(size_bytes) OVER newest_first)::BIGINT AS buffered_bytes
FROM (SELECT DISTINCT * FROM xe_events WHERE strlen(event_data) <= 4096)
WINDOW newest_first AS (PARTITION BY server_name ORDER BY ts DESC, event_id DESC)
QUALIFY buffered_bytes <= 4096
