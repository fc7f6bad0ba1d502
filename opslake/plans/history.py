"""Purge backup history. File and media records are nested in their backup set and deleted with it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from opslake.functions import is_true
from opslake.functions.lists import count_entries
from opslake.functions.text import isin_ignore_case
from opslake.functions.times import timestamp_literal
from opslake.operators.row_changes import Delete
from opslake.plans.edits import run_statements
from opslake.sources.schemas import SERVER_KEY
from opslake.sources.tables import Table


def is_expired(cutoff: datetime, dropped_databases: Sequence[str] = ()) -> Column:
    """Return whether a backup set finished before the cutoff or belongs to a dropped database."""
    too_old = col("finished_at") < timestamp_literal(cutoff)
    return is_true(too_old | isin_ignore_case("database_name", *dropped_databases))


def purge_history(
    backup_sets: DataFrame, expired: Column, target: Table
) -> tuple[int, int]:
    """Write unexpired backup sets as a new version and return the deleted and retained counts."""
    version = run_statements(backup_sets, {"expired": Delete(expired)}, target)
    return version.notes["affected"]["expired"], version.rows


def purge_summary(backup_sets: DataFrame, expired: Column) -> DataFrame:
    """Count the backup sets, files and media that a purge deletes and retains, per server."""
    file_count = count_entries("files")
    aggregates = {
        "sets_removed": count_if(expired),
        "sets_kept": count_if(~expired),
        "files_removed": F.sum(when(expired, file_count).otherwise(0)),
        "files_kept": F.sum(when(~expired, file_count).otherwise(0)),
    }
    media_totals = backup_sets.groupBy(*SERVER_KEY, "media_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    media_usage = media_totals.withColumn("in_use", col("sets_kept") > 0)
    return media_usage.groupBy(*SERVER_KEY).agg(
        *(F.sum(name).alias(name) for name in aggregates),
        count_if(~col("in_use")).alias("media_removed"),
        count_if("in_use").alias("media_kept"),
    )
