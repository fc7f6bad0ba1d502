WITH items AS (
    SELECT server_name, m.item_id, m.recipient, m.ts,
           CASE WHEN lower(m.status) IN ('sent', 'failed', 'unsent') THEN lower(m.status)
                WHEN lower(m.status) = 'retrying' THEN 'unsent' ELSE 'other' END AS listing
    FROM fleet_servers, unnest(mail_items) u(m) WHERE m IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY server_name, listing) AS listing_size FROM items
