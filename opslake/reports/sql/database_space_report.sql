SELECT server_name, database_id, name AS database_name,
       coalesce(list_sum([f.size_pages FOR f IN files IF f.kind = 'ROWS']), 0) / 128 AS data_mb,
       coalesce(list_sum([f.size_pages FOR f IN files IF f.kind = 'LOG']), 0) / 128 AS log_mb,
       100 * list_sum([f.used_pages FOR f IN measured])
           / nullif(list_sum([f.size_pages FOR f IN measured]), 0) AS log_used_percent,
       coalesce(list_sort(list_distinct([f.growth FOR f IN files])), []) AS growth_settings
FROM (SELECT *, [f FOR f IN files IF f.kind = 'LOG' AND f.size_pages + f.used_pages IS NOT NULL]
    AS measured
      FROM database_catalog)
