"""Replay a change data capture (CDC) log onto a table.

A log has `lsn` (log sequence number), `txn_id`, `ts`, `site` and `op`, followed by the table's
columns. Ops I and U carry the full new row and D only its key; C commits a transaction and R rolls
it back. Records may be duplicated or arrive out of order.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from opslake.functions.times import timestamp_literal
from opslake.operators.joins import skew_join
from opslake.operators.ordered import first_per_group
from opslake.sources.workspace import stage

INSERT = "I"
UPDATE = "U"
DELETE = "D"
COMMIT = "C"
ROLLBACK = "R"


def is_change() -> Column:
    """Return whether a record is a row change rather than a commit or rollback."""
    return col("op").isin(INSERT, UPDATE, DELETE)


def is_delete() -> Column:
    """Return whether a record is a delete."""
    return col("op") == DELETE


def lsn_precedence() -> list[Column]:
    """Return the precedence order within a single log: highest LSN first."""
    return [desc("lsn")]


def timestamp_precedence() -> list[Column]:
    """Return the precedence order across sites: latest timestamp, then site name, then highest LSN."""
    return [desc("ts"), asc("site"), desc("lsn")]


def get_commit_times(log_df: DataFrame) -> DataFrame:
    """Return each committed `txn_id` with `committed_at`, its earliest commit timestamp."""
    commits_df = log_df.filter(col("op") == COMMIT)
    return commits_df.groupBy("txn_id").agg(F.min("ts").alias("committed_at"))


def get_committed_changes(
    log_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return changes from committed transactions, optionally only those committed by `as_of`."""
    commits_df = get_commit_times(log_df)
    if as_of is not None:
        commits_df = commits_df.filter(col("committed_at") <= timestamp_literal(as_of))
    return skew_join(log_df.filter(is_change()), commits_df, ["txn_id"], "semi")


def get_latest_changes(
    changes_df: DataFrame,
    key_cols: Sequence[str],
    precedence: Sequence[Column] | None = None,
) -> DataFrame:
    """Return the highest-precedence change for each non-null key."""
    return first_per_group(
        changes_df.dropna(subset=list(key_cols)),
        key_cols,
        precedence or lsn_precedence(),
    )


def apply_changes(
    base_df: DataFrame, latest_changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Apply each change as an upsert or delete of all rows with its key, keeping other rows."""
    unchanged_df = skew_join(
        base_df, latest_changes_df.select(*key_cols), key_cols, "anti"
    ).select(*base_df.columns)
    return unchanged_df.unionByName(
        latest_changes_df.filter(~is_delete()).select(*base_df.columns)
    )


def replay_log(
    base_df: DataFrame,
    log_df: DataFrame,
    key_cols: Sequence[str],
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the table after applying all committed changes, or only those committed by `as_of`."""
    return apply_changes(
        base_df,
        stage(get_latest_changes(get_committed_changes(log_df, as_of), key_cols)),
        key_cols,
    )
