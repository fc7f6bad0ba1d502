numbered_indexes AS MATERIALIZED (SELECT *, row_number() OVER () AS index_number
    FROM object_indexes),
index_entries AS (
    SELECT index_number, table_columns, unnest(i.index_columns, max_depth := 2),
           generate_subscripts(i.index_columns, 1) AS place
    FROM numbered_indexes
), named_index_columns AS (
    SELECT index_number, place, key_ordinal, column_id, c.name
    FROM index_entries, unnest(table_columns) u(c)
    WHERE c.column_id = column_id AND c.name IS NOT NULL
)
