WITH
-- include: parsed_events
, tagged AS (
    SELECT server_name,
           regexp_replace(field['attach_activity_id'], '-[^-]*$', '') AS activity_id, ts
    FROM first_fields WHERE activity_id IS NOT NULL
), marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY server_name, activity_id ORDER BY ts)
                   + INTERVAL 30 SECOND AS follows_pause
    FROM tagged
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause)
        OVER (PARTITION BY server_name, activity_id ORDER BY ts) AS burst
    FROM marked
)
SELECT server_name, activity_id, min(ts) AS started_at, max(ts) AS ended_at,
       date_diff('microsecond', started_at, ended_at) AS duration_us, count(*) AS event_count
FROM numbered GROUP BY server_name, activity_id, burst
