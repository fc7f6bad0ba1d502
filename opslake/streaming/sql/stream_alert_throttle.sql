WITH RECURSIVE
-- include: firings
, decided AS (
    SELECT server_name, alert_number, place, ts AS last_sent, true AS is_sent
    FROM firings WHERE place = 1
    UNION ALL
    SELECT server_name, alert_number, place, if(is_due, ts, last_sent), is_due
    FROM (SELECT f.*, d.last_sent,
                 f.ts >= d.last_sent + to_seconds(coalesce(f.alert.delay_between_responses, 0))
                     AS is_due
          FROM decided d JOIN firings f USING (server_name, alert_number)
          WHERE f.place = d.place + 1)
)
SELECT server_name, alert.name AS alert_name, line_id, ts,
       place - 1 - lag(place, 1, 0) OVER (PARTITION BY server_name, alert_number ORDER BY place)
           AS suppressed_before
FROM firings JOIN decided USING (server_name, alert_number, place)
WHERE is_sent
