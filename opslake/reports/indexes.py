"""Reports on index definitions, usage, redundancy, fragmentation and missing indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_min,
    col,
    collect_set,
    count_if,
    desc,
    exists,
    inline,
    isnotnull,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from opslake.functions import is_true
from opslake.functions.lists import distinct_lowered
from opslake.functions.numbers import null_to_zero
from opslake.functions.text import isin_ignore_case
from opslake.operators.joins import skew_join
from opslake.operators.layout import fragmentation_action
from opslake.operators.nested import with_column_evaluated_once
from opslake.operators.ordered import with_preceding
from opslake.reports.catalog import (
    CLUSTERED_INDEX_ID,
    HEAP_ID,
    index_partitions,
    is_user_database,
    is_user_table,
    object_indexes,
    with_database_name,
)
from opslake.sources.schemas import DATABASE_KEY, OBJECT, SERVER_KEY
from opslake.sources.workspace import stage


def _index_name_columns(object_alias: str = "object_name") -> list[Column]:
    return [
        col("name").alias(object_alias),
        col("index.index_id"),
        col("index.name").alias("index_name"),
    ]


def index_usage(
    objects: DataFrame,
    databases: DataFrame,
    heaps: bool = False,
    views: bool = False,
    system_databases: bool = False,
) -> DataFrame:
    """Return reads and writes per used user-table index, by server and then scans descending."""
    selected_objects = objects.filter(
        col("type").isin("U", "V") if views else is_user_table()
    )
    if not system_databases:
        selected_objects = selected_objects.filter(is_user_database())
    is_in_scope = col("index.index_id") >= (HEAP_ID if heaps else CLUSTERED_INDEX_ID)
    used_indexes = object_indexes(selected_objects).filter(
        isnotnull("index.usage") & is_in_scope
    )
    usage = used_indexes.select(*OBJECT, *_index_name_columns(), "index.usage.*")
    return (
        with_database_name(usage, databases)
        .select(
            *DATABASE_KEY,
            "database_name",
            "object_id",
            "object_name",
            "index_id",
            "index_name",
            "user_seeks",
            "user_scans",
            "user_lookups",
            (usage.user_seeks + usage.user_scans + usage.user_lookups).alias(
                "user_reads"
            ),
            usage.user_updates.alias("user_writes"),
            "last_user_scan",
            "last_user_update",
        )
        .orderBy(
            *SERVER_KEY, desc("user_scans"), "database_id", "object_id", "index_id"
        )
    )


def unused_indexes(objects: DataFrame) -> DataFrame:
    """Return the indexes and heaps of user tables that have no recorded usage."""
    used_ids = F.filter("indexes", lambda index: index["usage"].isNotNull())["index_id"]
    indexes = object_indexes(
        objects.filter(is_user_table()).withColumn("used_ids", used_ids)
    )
    unused = indexes.filter(~is_true(array_contains("used_ids", col("index.index_id"))))
    return unused.select(*OBJECT, *_index_name_columns("table_name"))


def redundant_indexes(objects: DataFrame, statistics: DataFrame) -> DataFrame:
    """Find secondary indexes that are covered by another index and only add write overhead.

    An index is covered if its key is a prefix of another index that contains all its columns.
    Among exact duplicates the lowest index ID is kept, so all reported indexes can be dropped
    without losing query coverage. Indexes marked unique in `statistics` are never reported.
    """

    def with_column_ids(index: Column) -> Column:
        columns = F.filter(
            index["index_columns"], lambda entry: entry["column_id"].isNotNull()
        )
        ordinal_id_pairs = transform(
            columns, lambda entry: array(entry.key_ordinal, entry.column_id)
        )
        key_pairs = F.filter(sort_array(ordinal_id_pairs), lambda pair: pair[0] > 0)
        key_column_ids = transform(key_pairs, lambda pair: pair[1])
        all_column_ids = array_distinct(columns["column_id"])
        return index.withField("key", key_column_ids).withField("held", all_column_ids)

    def covers_current(other: Column) -> Column:
        missing_columns = array_except(current["held"], other["held"])
        is_wider = (other["key"] != current["key"]) | (
            size(other["held"]) > size(current["held"])
        )
        return (
            (F.slice(other["key"], 1, size(current["key"])) == current["key"])
            & ((other["index_id"] == CLUSTERED_INDEX_ID) | (size(missing_columns) == 0))
            & (other["index_id"] != current["index_id"])
            & ((other["index_id"] < current["index_id"]) | is_wider)
        )

    current = col("index")
    indexes_with_column_ids = transform("indexes", with_column_ids)
    tables = with_column_evaluated_once(
        objects.filter(is_user_table()), "indexes", indexes_with_column_ids
    )
    is_secondary = (current["index_id"] > CLUSTERED_INDEX_ID) & (
        size(current["key"]) > 0
    )
    flags = statistics.select(*OBJECT, inline("index_flags"))
    covered = (
        object_indexes(tables)
        .filter(is_secondary)
        .select(
            *OBJECT,
            *_index_name_columns("table_name"),
            array_min(F.filter("indexes", covers_current)["index_id"]).alias(
                "covered_by_index_id"
            ),
            current["usage"]["user_updates"].alias("user_writes"),
        )
        .filter(isnotnull("covered_by_index_id"))
    )
    unique_indexes = flags.filter(col("is_unique") == 1)
    return covered.join(unique_indexes, [*OBJECT, "index_id"], "anti").select(
        *covered.columns
    )


def fragmentation_advice(
    objects: DataFrame, table_name: str | None = None
) -> DataFrame:
    """Return each index partition's fragmentation and recommended action, for one table or all."""
    selected_objects = (
        objects
        if table_name is None
        else objects.filter(isin_ignore_case("name", table_name))
    )
    return index_partitions(selected_objects).select(
        *OBJECT,
        *_index_name_columns(),
        "partition.partition_number",
        "partition.avg_fragmentation_in_percent",
        fragmentation_action("partition.avg_fragmentation_in_percent").alias("advice"),
    )


def named_index_columns(index: Column) -> Column:
    """Return an index's sorted `{key_ordinal, column_id, name}` structs, omitting null names."""

    def with_name(entry: Column) -> Column:
        matches = F.filter(
            "table_columns", lambda column: column["column_id"] == entry["column_id"]
        )
        return struct(
            entry["key_ordinal"].alias("key_ordinal"),
            entry["column_id"].alias("column_id"),
            array_min(matches["name"]).alias("name"),
        )

    entries = transform(index["index_columns"], with_name)
    return sort_array(F.filter(entries, lambda entry: entry["name"].isNotNull()))


def index_key_listing(objects: DataFrame) -> DataFrame:
    """List every index with its ordered key columns and its included columns."""

    def format_column_names(entries: Column) -> Column:
        return when(size(entries) > 0, array_join(entries["name"], ", "))

    indexes = object_indexes(objects).filter(col("index.index_id") > HEAP_ID)
    key_columns = F.filter("columns", lambda entry: entry["key_ordinal"] > 0)
    included_columns = F.filter("columns", lambda entry: entry["key_ordinal"] == 0)
    return with_column_evaluated_once(
        indexes, "columns", named_index_columns(col("index"))
    ).select(
        *OBJECT,
        *_index_name_columns(),
        format_column_names(key_columns).alias("key_columns"),
        format_column_names(included_columns).alias("included_columns"),
    )


def _index_matches_columns(index_columns: Column, filter_columns: Column) -> Column:
    """Return whether an index's leading keys are exactly `filter_columns`, in any order."""
    leading_keys = F.filter(
        index_columns,
        lambda entry: entry["key_ordinal"].between(1, size(filter_columns)),
    )
    columns = F.filter(
        "table_columns",
        lambda column: array_contains(leading_keys["column_id"], column["column_id"]),
    )
    return sort_array(distinct_lowered(columns["name"])) == sort_array(filter_columns)


def missing_index_advice(trace: DataFrame, objects: DataFrame) -> DataFrame:
    """Recommend an index for each unindexed set of filter columns, ranked by total duration."""
    statements = trace.select(
        "row_id",
        *OBJECT,
        distinct_lowered("filter_cols").alias("key_columns"),
        distinct_lowered("select_cols").alias("selected"),
        null_to_zero("duration").alias("duration"),
    ).filter(isnotnull("object_id") & (size("key_columns") > 0))
    included_columns = posexplode_outer(array_except("selected", "key_columns"))
    # Each statement has one row per included column; total only the first to avoid double counting.
    is_first = null_to_zero("place") == 0
    candidates = (
        statements.distinct()
        .select(
            *OBJECT,
            "key_columns",
            "duration",
            included_columns.alias("place", "included"),
        )
        .groupBy(*OBJECT, "key_columns")
        .agg(
            sort_array(collect_set("included")).alias("include_columns"),
            count_if(is_first).alias("statements"),
            F.sum(when(is_first, col("duration"))).alias("total_duration"),
        )
    )
    tables = objects.filter(is_user_table())
    table_metadata = tables.select(
        *OBJECT, "name", "table_columns", "indexes.index_columns"
    )
    has_matching_index = exists(
        "index_columns",
        lambda columns: _index_matches_columns(columns, col("key_columns")),
    )
    missing_indexes = skew_join(candidates, table_metadata, OBJECT).filter(
        ~is_true(has_matching_index)
    )
    recommendations = missing_indexes.select(
        *OBJECT,
        "key_columns",
        col("name").alias("table_name"),
        "include_columns",
        "statements",
        "total_duration",
    )
    return _rank_by_duration(stage(recommendations))


def _rank_by_duration(recommendations: DataFrame) -> DataFrame:
    rank_offsets = with_preceding(
        recommendations.groupBy(*SERVER_KEY, "total_duration").count(),
        "costlier",
        F.sum,
        col("count"),
        keys=SERVER_KEY,
        order=[desc("total_duration")],
    )
    return skew_join(
        recommendations, rank_offsets, [*SERVER_KEY, "total_duration"]
    ).select(
        *recommendations.columns, (null_to_zero("costlier") + 1).alias("advice_rank")
    )
