WITH principals AS (
    SELECT server_name, database_id, name, lower(mirroring.safety_level_desc) AS safety,
           lower(mirroring.state_desc) AS state
    FROM database_catalog
    WHERE mirroring.guid IS NOT NULL AND lower(mirroring.role_desc) = 'principal'
)
SELECT server_name, database_id, action, name AS database_name,
       format('ALTER DATABASE [{0}] SET PARTNER {1}; PRINT ''[{0}] has {2}.'';', name, action, note)
           AS command
FROM principals, LATERAL (VALUES
    ('SAFETY OFF', safety = 'full', 'been set to asynchronous mirroring mode'),
    ('SAFETY FULL', safety = 'off', 'been set to synchronous mirroring mode'),
    ('SUSPEND', state <> 'suspended', 'had mirroring paused'),
    ('RESUME', state = 'suspended', 'had mirroring resumed'),
    ('FAILOVER', safety = 'full' AND state = 'synchronized', 'been manually failed over')
) actions(action, is_eligible, note)
WHERE is_eligible
