SELECT server_name, database_id, name AS database_name, product_version,
       if(product_version NOT LIKE '8%', 'catalog_flag', 'status_bits') AS rule
FROM database_catalog LEFT JOIN fleet_servers USING (server_name)
WHERE database_id > 4 AND CASE rule
    WHEN 'catalog_flag' THEN is_auto_shrink_on = 1 AND lower(state_desc) = 'online'
    ELSE status & (4194304 + 512) = 4194304 END
