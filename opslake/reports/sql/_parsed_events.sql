-- DuckDB has no XML parser. These patterns cover documents in the shape that the servers write.
events AS (
    SELECT DISTINCT e.*, e.ts + to_minutes(coalesce(s.utc_offset_minutes, 0)) AS local_ts
    FROM xe_events e LEFT JOIN fleet_servers s USING (server_name)
), elements AS (
    SELECT event_id, unnest(found) AS element, generate_subscripts(found, 1) AS place
    FROM (SELECT event_id,
                 regexp_extract_all(event_data, '(?s)<(?:data|action)[ >].*?</(?:data|action)>')
                     AS found
          FROM events WHERE ends_with(event_data, '</event>'))
), raw_fields AS (
    SELECT event_id, place, regexp_extract(element, '^<\w+ name="([^"]*)"', 1) AS name,
           regexp_extract(element, '(?s)<value>(.*)</value>', 1) AS raw
    FROM elements WHERE contains(element, '<value')
), fields AS (
    SELECT event_id, place, name, nullif(CASE
        WHEN starts_with(raw, '<![CDATA[') THEN raw[10:-4]
        WHEN NOT starts_with(raw, '<') THEN array_to_string([
            CASE WHEN starts_with(piece, '&#') THEN chr(piece[3:-2]::INT)
                 ELSE coalesce(MAP {'&lt;': '<', '&gt;': '>', '&amp;': '&', '&quot;': '"',
                                    '&apos;': ''''}[piece], piece) END
            FOR piece IN regexp_extract_all(raw, '&[^;]*;|[^&]+')], '') END, '') AS value
    FROM raw_fields
), first_fields AS (
    SELECT e.*, f.field
    FROM events e LEFT JOIN (
        SELECT event_id, map(list(name), list(value)) AS field
        FROM (SELECT DISTINCT ON (event_id, name) * FROM fields ORDER BY event_id, name, place)
        GROUP BY event_id) f USING (event_id)
), greatest_fields AS (
    SELECT event_id, name, max(value) AS value FROM fields GROUP BY ALL
)
