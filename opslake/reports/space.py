"""Reports on space usage of database files, transaction logs and tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    regexp_extract,
    when,
)

from opslake.functions.lists import (
    count_entries,
    flatten_entries,
    sorted_texts,
    sum_entries,
)
from opslake.functions.numbers import (
    PAGES_PER_MB,
    null_to_zero,
    percent,
    integer_divide,
)
from opslake.functions.text import isin_ignore_case
from opslake.functions.times import timestamp_literal, seconds_between
from opslake.operators.changes import COMMIT, ROLLBACK
from opslake.operators.joins import skew_join
from opslake.reports.catalog import (
    explode_database_entries,
    table_row_count,
    with_database_name,
)
from opslake.reports.traces import DATA_FILE_GROWTH, LOG_FILE_GROWTH
from opslake.sources.schemas import DATABASE_KEY, OBJECT

ACTIVE_SEGMENT = 2


def _files(kind: str) -> Column:
    return F.filter("files", lambda file: file["kind"] == kind)


def database_space_report(databases: DataFrame) -> DataFrame:
    """Report each database's data size, log size, log utilization and autogrowth settings."""

    def sum_size_mb(kind: str) -> Column:
        return null_to_zero(sum_entries(_files(kind)["size_pages"])) / PAGES_PER_MB

    logs_with_stats = F.filter(
        _files("LOG"),
        lambda file: file["size_pages"].isNotNull() & file["used_pages"].isNotNull(),
    )
    log_used_percent = percent(
        sum_entries(logs_with_stats["used_pages"]),
        sum_entries(logs_with_stats["size_pages"]),
    )
    return databases.select(
        *DATABASE_KEY,
        col("name").alias("database_name"),
        sum_size_mb("ROWS").alias("data_mb"),
        sum_size_mb("LOG").alias("log_mb"),
        log_used_percent.alias("log_used_percent"),
        array_distinct(sorted_texts("files.growth")).alias("growth_settings"),
    )


def growth_setting_review(
    databases: DataFrame, trace: DataFrame, min_increment_mb: int = 64
) -> DataFrame:
    """Summarize autogrowth events and stall time per file, and recommend a setting change.

    Percentage growth gets progressively slower, and small increments cause frequent growth. A file
    that grows despite an adequate increment was undersized, and one with growth disabled will fill
    up. Traced files missing from the catalog are included; their settings must be checked manually.
    """
    growth_stats = (
        trace.filter(col("event_class").isin(DATA_FILE_GROWTH, LOG_FILE_GROWTH))
        .select("row_id", *DATABASE_KEY, "file_name", "integer_data", "duration")
        .distinct()
        .groupBy(*DATABASE_KEY, col("file_name").alias("logical_name"))
        .agg(
            count("*").alias("growths"),
            (null_to_zero(F.sum("integer_data")) / PAGES_PER_MB).alias("grown_mb"),
            integer_divide(null_to_zero(F.sum("duration")), 1000).alias("stalled_ms"),
        )
    )
    increment_mb = regexp_extract("growth", r"^([0-9]+) MB$", 1).try_cast("long")
    advice = (
        when(col("growth").endswith("%"), "use_fixed_step")
        .when(increment_mb < min_increment_mb, "use_larger_step")
        .when(increment_mb.isNotNull(), "presize")
        .when(isin_ignore_case("growth", "none"), "enable_growth")
        .otherwise("check_setting")
    )
    output_columns = (
        "database_name",
        "logical_name",
        "growth",
        "growths",
        "grown_mb",
        "stalled_ms",
    )
    file_key = [*DATABASE_KEY, "logical_name"]
    catalog_files = explode_database_entries(databases, "files")
    settings = catalog_files.groupBy(*file_key).agg(F.min("growth").alias("growth"))
    joined = with_database_name(
        growth_stats.join(settings, file_key, "left"), databases
    )
    return joined.select(*DATABASE_KEY, *output_columns, advice.alias("advice"))


def count_added_segments(growth_pages: Column) -> Column:
    """Count the virtual log files added by a growth event: 4 up to 64 MB, 8 up to 1 GB, else 16."""
    return (
        when(growth_pages <= 64 * PAGES_PER_MB, 4)
        .when(growth_pages <= 1024 * PAGES_PER_MB, 8)
        .otherwise(16)
    )


def log_segment_report(databases: DataFrame, trace: DataFrame) -> DataFrame:
    """Report each database's virtual log file counts and the number implied by traced growth."""
    growth_stats = (
        trace.filter(
            (col("event_class") == LOG_FILE_GROWTH) & (col("integer_data") > 0)
        )
        .select("row_id", *DATABASE_KEY, "integer_data")
        .distinct()
        .groupBy(*DATABASE_KEY)
        .agg(
            count("*").alias("growth_count"),
            F.sum(count_added_segments(col("integer_data"))).alias("implied_segments"),
        )
    )
    segments = flatten_entries(_files("LOG")["segments"])
    segment_counts = databases.select(
        *DATABASE_KEY,
        col("name").alias("database_name"),
        count_entries(segments).alias("segments"),
        count_entries(segments, lambda status: status == ACTIVE_SEGMENT).alias(
            "active_segments"
        ),
    )
    return segment_counts.join(growth_stats, list(DATABASE_KEY), "left").fillna(0)


def empty_tables(objects: DataFrame) -> DataFrame:
    """Return objects whose partitions have a known row count of zero."""
    row_counts = objects.select(
        *OBJECT, col("name").alias("table_name"), table_row_count().alias("records")
    )
    return row_counts.filter(col("records") == 0)


def log_record_counts(
    log: DataFrame, start_lsn: int | None = None, end_lsn: int | None = None
) -> DataFrame:
    """Count log records in an inclusive LSN range by site, operation and transaction state.

    Transaction state is derived from the full log, including commits and rollbacks outside the range.
    """
    lsn = col("lsn")
    in_range = lsn.between(
        lsn if start_lsn is None else start_lsn, lsn if end_lsn is None else end_lsn
    )
    transaction_stats = (
        log.filter(in_range | col("op").isin(COMMIT, ROLLBACK))
        .select("txn_id", "site", "op", when(in_range, lsn).alias("lsn"))
        .distinct()
        .groupBy("txn_id", "site", "op")
        .agg(
            count(lsn).alias("records"),
            F.min(lsn).alias("first"),
            F.max(lsn).alias("last"),
        )
    )

    def has_operation(op: str) -> Column:
        # Each window partition has only one row per site and operation, even for large transactions.
        return bool_or(col("op") == op).over(Window.partitionBy("txn_id"))

    state = (
        when(has_operation(COMMIT), "committed")
        .when(has_operation(ROLLBACK), "rolled_back")
        .otherwise("open")
    )
    return (
        transaction_stats.withColumn("txn_state", state)
        .filter(col("records") > 0)
        .groupBy("site", "op", "txn_state")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("transactions"),
            F.min("first").alias("first_lsn"),
            F.max("last").alias("last_lsn"),
        )
    )


def open_transactions(log: DataFrame, now: datetime) -> DataFrame:
    """Return open transactions. Backups cannot truncate the log past the oldest one."""
    is_txn_end = col("op").isin(COMMIT, ROLLBACK)
    open_records = skew_join(
        log.filter(~is_txn_end), log.filter(is_txn_end), ["txn_id"], "anti"
    )
    return open_records.groupBy("txn_id").agg(
        count_distinct("lsn").alias("changes"),
        F.min("lsn").alias("first_lsn"),
        F.min("ts").alias("started_at"),
        seconds_between(F.min("ts"), timestamp_literal(now)).alias("open_seconds"),
    )
