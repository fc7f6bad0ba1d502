"""Recommend the indexes that most reduce the execution time of a traced workload.

Statements are parsed from their raw text, following procedure calls, and each table access is
reduced to a query shape: its equality, range and required columns. A cost model estimates a shape's
cost with an index as a fraction of a full scan, and the traced duration under the existing indexes
converts that fraction into time. Indexes are then selected greedily, for all tables at once, until
none has a net gain. Each index is scored by its marginal gain over the existing and previously
selected indexes, minus a penalty for write overhead.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count
from operator import call

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    lower,
    map_from_arrays,
    posexplode_outer,
    rint,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from opslake.functions import is_true, let, statements
from opslake.functions.lists import distinct_lowered
from opslake.functions.numbers import null_to_zero, percent
from opslake.functions.text import bracketed, concat_text
from opslake.operators.joins import skew_join
from opslake.operators.ordered import first_per_group
from opslake.reports.catalog import CLUSTERED_INDEX_ID, is_user_table
from opslake.reports.index_picks import (
    EQUALITY_SELECTIVITY,
    FIXED_COST,
    LOOKUP_PENALTY,
    RANGE_SELECTIVITY,
    WRITE_PENALTY,
    recommend_indexes_per_table,
)
from opslake.reports.indexes import named_index_columns
from opslake.reports.workload import TABLE_NAME, read_workload
from opslake.session import run_concurrently
from opslake.sources.schemas import DATABASE_KEY, OBJECT
from opslake.sources.workspace import scratch_space, stage

SHAPE_ROW_LIMIT = 2000


def recommend_indexes(
    trace_df: DataFrame,
    objects_df: DataFrame,
    procedures: DataFrame | None = None,
    statistics: DataFrame | None = None,
    per_table: int | None = None,
    min_gain_percent: float = 0,
    row_limit: int = SHAPE_ROW_LIMIT,
) -> DataFrame:
    """Return new covering indexes with their selection order and net gain, plus unanalysed time.

    A batch's duration is split evenly across its table accesses. Time that matches no catalog table
    is reported as `unanalysed_us`, in one row per database with a null `object_id`. All
    recommendations are returned unless `per_table` caps their number or `min_gain_percent` sets a
    minimum gain as a percentage of the table's time.

    A table's indexes are selected in a single pass. Tables with more than `row_limit` query shapes
    are instead distributed across the cluster and take one pass per index, with the same result.
    """
    if per_table is not None and per_table < 1:
        raise ValueError("at least one index per table must be allowed")
    clamped_df = trace_df.withColumn("duration", greatest("duration", lit(0)))
    readers = (
        lambda: read_workload(
            clamped_df, procedures, statements.without_dynamic_call("text_data")
        ),
        lambda: stage(_build_table_metadata(objects_df, statistics)),
    )
    with scratch_space(trace_df.sparkSession) as persist_result:
        (batches_df, accesses_df), tables_df = run_concurrently(
            trace_df.sparkSession, call, readers
        )
        resolved_df = stage(_resolve_table_accesses(batches_df, accesses_df, tables_df))
        shapes_df = stage(
            _with_ideal_key(stage(_aggregate_query_shapes(resolved_df, tables_df)))
        )
        large_tables_df, pick_dfs = (
            shapes_df.groupBy(*OBJECT).count().filter(col("count") > row_limit),
            [],
        )
        if not large_tables_df.isEmpty():
            large_table_shapes_df, shapes_df = (
                skew_join(shapes_df, large_tables_df, OBJECT, how)
                for how in ("semi", "anti")
            )
            pick_dfs += _pick_indexes_distributed(
                stage(large_table_shapes_df), per_table, min_gain_percent
            )
        pick_dfs.append(
            recommend_indexes_per_table(shapes_df, per_table, min_gain_percent)
        )
        recommendations_df = _describe(
            reduce(DataFrame.unionByName, pick_dfs).join(tables_df, list(OBJECT))
        )
        return persist_result(
            recommendations_df.unionByName(
                _sum_unanalysed_time(resolved_df), allowMissingColumns=True
            )
        )


def _pick_indexes_distributed(
    shapes_df: DataFrame, per_table: int | None, min_gain_percent: float
) -> Iterator[DataFrame]:
    for pick_number in count(1):
        evaluated_df = _evaluate_candidate_keys(shapes_df, _select_best_keys(shapes_df))
        exceeds_min_gain = 100 * col("estimated_gain_us") > min_gain_percent * col(
            "table_time"
        )
        yield (
            picks_df := stage(
                evaluated_df.filter(exceeds_min_gain).withColumn(
                    "pick", lit(pick_number)
                )
            )
        )
        if pick_number == per_table or picks_df.isEmpty():
            return
        # Drop tables with no index selected in this pass, as later passes would not find one either.
        with_pick_df = skew_join(shapes_df, picks_df.select(*OBJECT, "key"), OBJECT)
        updated_df = with_pick_df.withColumn(
            "cost", least("cost", _estimate_cost(col("key")))
        )
        shapes_df = stage(updated_df.drop("key"))


def _build_table_metadata(
    objects_df: DataFrame, statistics: DataFrame | None
) -> DataFrame:
    """Return each user table's lowercase name, columns, selectivities and existing indexes."""

    def build_index_definition(index: Column) -> Column:
        def build_struct(columns: Column) -> Column:
            keys = F.filter(columns, lambda column: column["key_ordinal"] > 0)
            covered_columns = when(
                index["index_id"] == CLUSTERED_INDEX_ID, col("columns")
            )
            return struct(
                distinct_lowered(keys["name"]).alias("key"),
                covered_columns.otherwise(distinct_lowered(columns["name"])).alias(
                    "held"
                ),
            )

        return let(named_index_columns(index), build_struct)

    def estimate_selectivity(name: Column) -> Column:
        if statistics is None:
            return lit(EQUALITY_SELECTIVITY)
        column = get("table_columns", array_position("lowered", name).cast("int") - 1)
        position = (
            array_position("column_counts.column_id", column["column_id"]).cast("int")
            - 1
        )
        return let(
            get("column_counts", position)["distinct_count"],
            lambda distinct_count: when(
                distinct_count > 0, 1 / distinct_count
            ).otherwise(EQUALITY_SELECTIVITY),
        )

    tables_df = objects_df.filter(is_user_table())
    if statistics is not None:
        tables_df = tables_df.join(statistics, list(OBJECT), "left")
    lowercase_names = transform("table_columns.name", lambda name: lower(name))
    columns = distinct_lowered("table_columns.name")
    tables_df = tables_df.withColumns({"lowered": lowercase_names, "columns": columns})
    return tables_df.select(
        *OBJECT,
        lower("name").alias("table"),
        col("name").alias("table_name"),
        array_compact("table_columns.name").alias("spellings"),
        "columns",
        map_from_arrays("columns", transform("columns", estimate_selectivity)).alias(
            "selectivity"
        ),
        transform(array_compact("indexes"), build_index_definition).alias("existing"),
    )


def _resolve_table_accesses(
    batches_df: DataFrame, accesses_df: DataFrame, tables_df: DataFrame
) -> DataFrame:
    """Add each access's share of the batch `time`, and its `object_id` if the table is known.

    If several tables have the same name, prefer the one identified by the trace. Otherwise, split
    the time evenly across them.
    """
    candidates_df = tables_df.groupBy(*TABLE_NAME).agg(
        collect_list("object_id").alias("candidates")
    )
    resolved_df = skew_join(accesses_df, candidates_df, TABLE_NAME, "left").drop(
        *DATABASE_KEY
    )
    is_traced = is_true(array_contains("candidates", col("traced_object_id")))
    object_ids = when(is_traced, array("traced_object_id")).otherwise(col("candidates"))
    time_per_access = col("total_duration") / F.count("*").over(
        Window.partitionBy("batch_id")
    )
    return (
        batches_df.drop("accesses", "calls")
        .join(resolved_df, "batch_id", "left")
        .withColumn("time", time_per_access / coalesce(array_size(object_ids), lit(1)))
        .withColumn("object_id", explode_outer(object_ids))
    )


def _sum_unanalysed_time(accesses_df: DataFrame) -> DataFrame:
    unmatched_by_database = accesses_df.filter(isnull("object_id")).groupBy(
        *DATABASE_KEY
    )
    return unmatched_by_database.agg(
        rint(F.sum("time")).cast("bigint").alias("unanalysed_us")
    )


def _aggregate_query_shapes(accesses_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Aggregate statement count, `time` and current `cost` by table and query shape."""

    def filter_known_columns(*array_columns: str) -> Column:
        return array_intersect("columns", concat(*array_columns))

    required_columns = (
        when(col("is_write"), array_union("fixed", "confined"))
        .when(col("takes_all"), col("columns"))
        .otherwise(filter_known_columns("mentioned"))
    )

    def estimate_existing_cost(index: Column) -> Column:
        is_covering = size(array_except("needed", index["held"])) == 0
        return _estimate_cost(
            index["key"], when(is_covering, 1.0).otherwise(LOOKUP_PENALTY)
        )

    cost = least(array_min(transform("existing", estimate_existing_cost)), lit(1.0))
    return (
        skew_join(accesses_df, tables_df, OBJECT)
        .withColumn("fixed", filter_known_columns("fixed", "null_tested"))
        .withColumn("shares", transform("fixed", lambda name: col("selectivity")[name]))
        .withColumn("confined", array_except(filter_known_columns("confined"), "fixed"))
        .withColumn("needed", required_columns)
        .groupBy(*OBJECT, "fixed", "shares", "confined", "needed", "is_write")
        .agg(
            F.sum("executions").alias("statements"),
            F.sum(rint("time").cast("bigint")).alias("time"),
            F.min(cost).alias("cost"),
        )
        .withColumn("scan_time", col("time") / col("cost"))
    )


def _estimate_cost(key: Column, row_cost: Column | float = 1.0) -> Column:
    """Estimate a query shape's cost with the given index key, as a fraction of a full scan.

    A seek uses the leading key columns with equality predicates, plus the next column if it has a
    range predicate.
    """
    first_non_equality = get(array_except(key, "fixed"), 0)
    equality_prefix_length = coalesce(
        array_position(key, first_non_equality) - 1, array_size(key)
    )
    range_selectivity = when(
        array_contains("confined", first_non_equality), RANGE_SELECTIVITY
    ).otherwise(1.0)
    selectivity = aggregate(
        F.slice(key, 1, equality_prefix_length.cast("int")),
        range_selectivity,
        lambda acc, name: acc * map_from_arrays("fixed", "shares")[name],
    )
    return FIXED_COST + (1 - FIXED_COST) * least(selectivity * row_cost, lit(1.0))


def _estimate_gain(key: Column) -> Column:
    """Estimate the time saved for a query shape by a covering index with the given key."""
    return col("scan_time") * greatest(col("cost") - _estimate_cost(key), lit(0.0))


def _with_ideal_key(shapes_df: DataFrame) -> DataFrame:
    """Add each query shape's ideal index key.

    Columns with more workload time come first, so that shapes tend to share key prefixes.
    """
    predicates_df = shapes_df.select(
        *OBJECT, "time", explode(concat("fixed", "confined")).alias("name")
    )
    ranking_df = (
        predicates_df.groupBy(*OBJECT, "name")
        .agg((-F.sum("time")).alias("idleness"))
        .groupBy(*OBJECT)
        .agg(
            sort_array(collect_list(struct("idleness", "name")))["name"].alias("ranked")
        )
    )
    ideal_key = concat(
        array_intersect("ranked", "fixed"),
        F.slice(array_intersect("ranked", "confined"), 1, 1),
    )
    return (
        skew_join(shapes_df, ranking_df, OBJECT)
        .withColumn("wanted", ideal_key)
        .drop("ranked")
    )


def _explode_key_prefixes(key: str) -> Column:
    return explode(transform(key, lambda _, i: F.slice(key, 1, i + 1))).alias("prefix")


def _select_best_keys(shapes_df: DataFrame) -> DataFrame:
    """Select each table's highest-scoring key without joining candidates to query shapes.

    Each shape generates one candidate key per predicate column, with that column first. Every
    prefix is scored by the marginal gain of its last column, and a key's score is the sum over its
    prefixes.
    """
    candidate_keys = concat(
        transform("fixed", lambda name: array_union(array(name), "wanted")),
        transform("confined", lambda name: array(name)),
    )
    prefixes_df = shapes_df.withColumn("key", explode(candidate_keys)).select(
        "*", _explode_key_prefixes("key")
    )
    marginal_gain = _estimate_gain(col("prefix")) - _estimate_gain(
        F.slice("prefix", 1, size("prefix") - 1)
    )
    prefix_gains_df = stage(
        prefixes_df.groupBy(*OBJECT, "prefix").agg(
            F.sum(rint(marginal_gain)).alias("credit")
        )
    )
    key_scores_df = (
        prefix_gains_df.filter(col("credit") > 0)
        .select(*OBJECT, col("prefix").alias("key"))
        .select("*", _explode_key_prefixes("key"))
        .transform(skew_join, prefix_gains_df, [*OBJECT, "prefix"])
        .groupBy(*OBJECT, "key")
        .agg(F.sum("credit").alias("worth"))
    )
    return first_per_group(key_scores_df, OBJECT, [desc("worth"), "key"]).drop("worth")


def _evaluate_candidate_keys(shapes_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Sum each candidate key's gain over its table's query shapes and subtract write overhead."""
    gains_df = skew_join(shapes_df, keys, OBJECT).withColumn(
        "gain", _estimate_gain(col("key"))
    )
    has_gain = col("gain") > 0
    included_columns = posexplode_outer(when(has_gain, array_except("needed", "key")))

    def sum_once_per_shape(value: Column, condition: Column | bool = True) -> Column:
        return null_to_zero(
            F.sum(when((null_to_zero("place") == 0) & condition, value))
        )

    write_overhead = sum_once_per_shape(col("time"), col("is_write")) * WRITE_PENALTY
    return (
        gains_df.select("*", included_columns.alias("place", "included"))
        .groupBy(*OBJECT, "key")
        .agg(
            sort_array(collect_set("included")).alias("included"),
            sum_once_per_shape(col("statements"), has_gain).alias("statements_helped"),
            floor(sum_once_per_shape(rint("gain")) - write_overhead).alias(
                "estimated_gain_us"
            ),
            sum_once_per_shape(col("time")).alias("table_time"),
        )
    )


def _describe(picks_df: DataFrame) -> DataFrame:
    def restore_case(array_column: str) -> Column:
        def get_original_name(name: Column) -> Column:
            return array_min(
                F.filter("spellings", lambda original: lower(original) == name)
            )

        return transform(array_column, get_original_name)

    def format_column_list(array_column: str) -> Column:
        return concat_text(
            "(", array_join(transform(restore_case(array_column), bracketed), ", "), ")"
        )

    index_name = concat_text(
        "ix_", col("table_name"), "_", array_join(restore_case("key"), "_")
    )
    include_clause = when(
        size("included") > 0, concat_text(" INCLUDE ", format_column_list("included"))
    )
    statement = concat_text(
        "CREATE INDEX ",
        bracketed(index_name),
        " ON ",
        bracketed("table_name"),
        " ",
        format_column_list("key"),
        include_clause.otherwise(""),
    )
    return picks_df.select(
        *OBJECT,
        "table_name",
        "pick",
        restore_case("key").alias("key_columns"),
        restore_case("included").alias("include_columns"),
        "statements_helped",
        "estimated_gain_us",
        percent("estimated_gain_us", "table_time").alias("estimated_gain_percent"),
        statement.alias("create_statement"),
    )
