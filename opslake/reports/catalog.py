"""Flattened views of the nested catalogs, shared by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from opslake.functions.lists import flatten_entries, sum_entries
from opslake.functions.times import to_local_time
from opslake.operators.joins import skew_join
from opslake.operators.nested import unnest
from opslake.sources.schemas import DATABASE_KEY, LAST_SYSTEM_DATABASE_ID, SERVER_KEY

# A table's rows are stored in its heap or clustered index; other indexes duplicate them.
HEAP_ID, CLUSTERED_INDEX_ID = 0, 1


def is_user_database() -> Column:
    """Return whether a row belongs to a user database rather than a system database."""
    return col("database_id") > LAST_SYSTEM_DATABASE_ID


def is_user_table() -> Column:
    """Return whether an object is a user table."""
    return col("type") == "U"


def table_row_count() -> Column:
    """Return the total row count across an object's partitions, or null if unknown."""
    base_indexes = F.filter(
        "indexes", lambda index: index["index_id"].isin(HEAP_ID, CLUSTERED_INDEX_ID)
    )
    return sum_entries(flatten_entries(base_indexes["partitions"])["row_count"])


def explode_server_entries(servers: DataFrame, array_column: str) -> DataFrame:
    """Explode a server array column into rows with the server key and the entry's fields."""
    return unnest(servers, array_column, "entry").select(*SERVER_KEY, "entry.*")


def explode_database_entries(databases: DataFrame, array_column: str) -> DataFrame:
    """Explode a database array column into one row per entry, with the database key and name."""
    entries = unnest(databases, array_column, "entry")
    return entries.select(*DATABASE_KEY, col("name").alias("database_name"), "entry.*")


def database_names(databases: DataFrame) -> DataFrame:
    """Return each database's key and `database_name`."""
    return databases.select(*DATABASE_KEY, col("name").alias("database_name"))


def with_database_name(df: DataFrame, databases: DataFrame) -> DataFrame:
    """Add `database_name`, looked up by server and `database_id`; null if unmatched."""
    return skew_join(df, database_names(databases), DATABASE_KEY, "left")


def with_local_time(df: DataFrame, servers: DataFrame, utc_column: str) -> DataFrame:
    """Add `actual_time` by converting `utc_column` to the server's local time."""
    offsets = servers.select(*SERVER_KEY, "utc_offset_minutes")
    return (
        skew_join(df, offsets, SERVER_KEY, "left")
        .withColumn("actual_time", to_local_time(utc_column, "utc_offset_minutes"))
        .drop("utc_offset_minutes")
    )


def object_indexes(objects: DataFrame) -> DataFrame:
    """Explode objects into one row per index or heap, in the `index` column."""
    return unnest(objects, "indexes", "index")


def index_partitions(objects: DataFrame) -> DataFrame:
    """Explode objects into one row per index partition, with `index` and `partition` columns."""
    return unnest(object_indexes(objects), "index.partitions", "partition")
