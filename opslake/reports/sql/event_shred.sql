WITH
-- include: parsed_events
SELECT event_id, server_name,
       TRY_CAST(regexp_extract(event_data, ' timestamp="([^"]*)"', 1) AS TIMESTAMP)
           + (local_ts - ts) AS actual_time,
       regexp_extract(event_data, '^<event name="([^"]*)"', 1) AS event_type,
       name AS parsed_name, value AS node_value
FROM events JOIN fields USING (event_id)
