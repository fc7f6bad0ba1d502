object_indexes AS (
    SELECT o.*, i FROM object_catalog o, unnest(o.indexes) u(i) WHERE i IS NOT NULL
), index_partitions AS (
    SELECT x.*, p FROM object_indexes x, unnest(x.i.partitions) u(p) WHERE p IS NOT NULL
)
