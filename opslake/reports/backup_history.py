"""Database backup and recovery reports built from the servers' backup history.

Database name casing varies in the history, so backup sets join to databases on the lowercased name.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from opslake.functions import is_true
from opslake.functions.lists import count_entries, sorted_texts, sum_entries
from opslake.functions.numbers import null_to_zero
from opslake.functions.text import (
    bracketed,
    concat_text,
    isin_ignore_case,
    quote_unicode_literal,
)
from opslake.functions.times import timestamp_literal, seconds_between
from opslake.operators.joins import skew_join
from opslake.operators.ordered import first_per_group, with_preceding
from opslake.reports.catalog import is_user_database
from opslake.sources.schemas import BACKUP_SETS, DATABASE_KEY, SERVER_KEY

SYSTEM_DATABASES = ("master", "model", "tempdb", "msdb")
# Under these recovery models, only a log backup truncates the transaction log.
LOG_RETAINING_MODELS = ("FULL", "BULK_LOGGED")
BACKUP_DATABASE_KEY = (*SERVER_KEY, "database_key")
MEDIA_KEY = (*SERVER_KEY, "media_id")


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def _with_database_key(backup_sets: DataFrame) -> DataFrame:
    return backup_sets.withColumn("database_key", lower("database_name")).drop(
        "database_name"
    )


def _filter_restorable_sets(backup_sets: DataFrame, as_of: datetime) -> DataFrame:
    """Return backup sets finished by `as_of` that belong to a restore chain (not copy-only)."""
    finished = _with_database_key(backup_sets).filter(
        col("finished_at") <= timestamp_literal(as_of)
    )
    return finished.filter(col("is_copy_only") == 0)


def _join_to_databases(databases: DataFrame, backup_summary: DataFrame) -> DataFrame:
    """Add `database_name` to each database and left-join its single backup summary row."""
    keyed_databases = databases.withColumns(
        {"database_name": col("name"), "database_key": lower("name")}
    )
    return skew_join(keyed_databases, backup_summary, BACKUP_DATABASE_KEY, "left")


def with_last_backup(
    databases: DataFrame, backup_sets: DataFrame, kind: str
) -> DataFrame:
    """Add `last_backup`, the latest finish time for backups of `kind`, excluding copy-only ones."""
    backups = _with_database_key(backup_sets).filter(
        _is_kind(kind) & (col("is_copy_only") == 0)
    )
    latest = backups.groupBy(*BACKUP_DATABASE_KEY).agg(
        F.max("finished_at").alias("last_backup")
    )
    return _join_to_databases(databases, latest)


def latest_backup(databases: DataFrame, backup_sets: DataFrame) -> DataFrame:
    """Return each database's latest backup and media position, flagging missing backups."""
    output_columns = ("backup_set_id", "kind", "finished_at", "device", "position")
    latest = first_per_group(
        _with_database_key(backup_sets), BACKUP_DATABASE_KEY, [desc("backup_set_id")]
    )
    return _join_to_databases(
        databases, latest.select(*BACKUP_DATABASE_KEY, *output_columns)
    ).select(
        *DATABASE_KEY,
        "database_name",
        *output_columns,
        isnull("position").alias("backup_missing"),
    )


def replica_readiness(databases: DataFrame, backup_sets: DataFrame) -> DataFrame:
    """Check each user database for the full recovery model and full backup a replica requires."""
    readiness = (
        when(
            ~is_true(isin_ignore_case("recovery_model_desc", "FULL")),
            "needs_full_recovery",
        )
        .when(isnull("last_backup"), "needs_full_backup")
        .otherwise("ready")
    )
    user_databases = databases.filter(~isin_ignore_case("name", *SYSTEM_DATABASES))
    return with_last_backup(user_databases, backup_sets, "FULL").select(
        *DATABASE_KEY,
        "database_name",
        "recovery_model_desc",
        col("last_backup").alias("last_full_backup"),
        readiness.alias("verdict"),
    )


def recovery_model_report(
    databases: DataFrame,
    backup_sets: DataFrame,
    log_backups_since: datetime,
    user_only: bool = True,
) -> DataFrame:
    """Return each database's recovery model and flag log growth due to overdue log backups."""
    if user_only:
        databases = databases.filter(~isin_ignore_case("name", *SYSTEM_DATABASES))
    retains_log = is_true(
        isin_ignore_case("recovery_model_desc", *LOG_RETAINING_MODELS)
    )
    is_truncated = is_true(col("last_backup") >= timestamp_literal(log_backups_since))
    return with_last_backup(databases, backup_sets, "LOG").select(
        *DATABASE_KEY,
        "database_name",
        "recovery_model_desc",
        col("last_backup").alias("last_log_backup"),
        (retains_log & ~is_truncated).alias("log_is_piling_up"),
    )


def backup_contents(backup_sets: DataFrame) -> DataFrame:
    """Return each backup set's header, files and size, with totals for its backup media."""
    backups = backup_sets.select(
        *BACKUP_SETS.key,
        "media_id",
        "device",
        "position",
        "database_name",
        "kind",
        "finished_at",
        count_entries("files").alias("file_count"),
        null_to_zero(sum_entries("files.size_bytes")).alias("total_bytes"),
        sorted_texts("files.logical_name").alias("logical_names"),
    )
    media_totals = backups.groupBy(*MEDIA_KEY).agg(
        count("*").alias("media_sets"), F.sum("total_bytes").alias("media_bytes")
    )
    return skew_join(backups, media_totals, MEDIA_KEY).select(
        *backups.columns, "media_sets", "media_bytes"
    )


def restore_chain(backup_sets: DataFrame, as_of: datetime) -> DataFrame:
    """Return the restore sequence: latest full, latest differential after it, then all later logs."""

    def get_latest_id(kind: str) -> Column:
        return F.max(when(_is_kind(kind), set_id))

    backups = _filter_restorable_sets(backup_sets, as_of)
    set_id = col("backup_set_id")
    chain_bounds = backups.groupBy(*BACKUP_DATABASE_KEY).agg(
        get_latest_id("FULL").alias("full_id"),
        greatest(get_latest_id("FULL"), get_latest_id("DIFF")).alias("base_id"),
        greatest(
            get_latest_id("FULL"), get_latest_id("DIFF"), get_latest_id("LOG")
        ).alias("last_id"),
    )
    chain = skew_join(
        backups, chain_bounds.filter(isnotnull("full_id")), BACKUP_DATABASE_KEY
    ).filter(
        set_id.isin(col("full_id"), col("base_id"))
        | (_is_kind("LOG") & (set_id > col("base_id")))
    )
    numbered_steps = with_preceding(
        chain, "earlier_steps", F.sum, lit(1), keys=BACKUP_DATABASE_KEY, order=[set_id]
    )
    return numbered_steps.select(
        *BACKUP_SETS.key,
        col("database_key").alias("database_name"),
        (null_to_zero("earlier_steps") + 1).cast("int").alias("step"),
        "kind",
        "device",
        "position",
        (set_id == col("last_id")).alias("is_last"),
    )


def restore_scripts(
    backup_sets: DataFrame, databases: DataFrame, as_of: datetime
) -> DataFrame:
    """Generate a RESTORE statement per `restore_chain` step; null if its media location is unknown.

    Only the last step uses RECOVERY, since a recovered database accepts no further restores. Some
    servers are case-sensitive, so database name casing comes from the catalog, falling back to the
    latest backup.
    """
    catalog_names = databases.select(
        *SERVER_KEY, col("name").alias("database_name"), "database_id"
    )
    precedence = struct("database_id", "backup_set_id")
    canonical_names = (
        backup_sets.unionByName(catalog_names, allowMissingColumns=True)
        .groupBy(*SERVER_KEY, lower("database_name").alias("database_key"))
        .agg(max_by("database_name", precedence).alias("database_name"))
    )
    steps = restore_chain(backup_sets, as_of).withColumnRenamed(
        "database_name", "database_key"
    )
    chain = skew_join(steps, canonical_names, BACKUP_DATABASE_KEY)
    statement = concat_text(
        when(_is_kind("LOG"), "RESTORE LOG ").otherwise("RESTORE DATABASE "),
        bracketed("database_name"),
        " FROM DISK = ",
        quote_unicode_literal("device"),
        " WITH FILE = ",
        col("position"),
        when(col("is_last"), ", RECOVERY").otherwise(", NORECOVERY"),
    )
    return chain.select(
        *SERVER_KEY, "database_name", "step", statement.alias("statement")
    )


def data_loss_exposure(
    databases: DataFrame, backup_sets: DataFrame, now: datetime
) -> DataFrame:
    """Return each user database's time since its last recovery point and longest gap without one."""
    backups = _filter_restorable_sets(backup_sets, now)
    full_backups = backups.filter(_is_kind("FULL"))
    chain_starts = full_backups.groupBy(*BACKUP_DATABASE_KEY).agg(
        F.min("finished_at").alias("start")
    )
    recovery_points = skew_join(backups, chain_starts, BACKUP_DATABASE_KEY).filter(
        col("finished_at") >= col("start")
    )
    intervals = with_preceding(
        recovery_points.select(*BACKUP_DATABASE_KEY, "finished_at").distinct(),
        "previous",
        F.max,
        col("finished_at"),
        keys=BACKUP_DATABASE_KEY,
        order=["finished_at"],
    )
    coverage = intervals.groupBy(*BACKUP_DATABASE_KEY).agg(
        count("*").alias("points"),
        F.max("finished_at").alias("last_point"),
        F.max(seconds_between("previous", "finished_at")).alias("longest_gap"),
    )
    exposure = seconds_between("last_point", timestamp_literal(now))
    return _join_to_databases(databases.filter(is_user_database()), coverage).select(
        *DATABASE_KEY,
        "database_name",
        null_to_zero("points").alias("recovery_points"),
        "last_point",
        exposure.alias("exposure_seconds"),
        greatest("longest_gap", exposure).alias("longest_gap_seconds"),
    )
