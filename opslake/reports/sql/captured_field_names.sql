WITH
-- include: parsed_events
SELECT event_name, count(*) AS field_count,
       string_agg('[' || replace(name, ']', ']]') || ']', ',' ORDER BY name) AS field_list
FROM (SELECT DISTINCT event_name, name FROM events JOIN fields USING (event_id))
GROUP BY event_name
