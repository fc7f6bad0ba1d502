"""Jobs that operate on a single stored table, identified by its directory, rather than on exports."""

import os
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from opslake.operators.constraints import ColumnRule
from opslake.operators.layout import take_first_rows, measure_table_fragmentation
from opslake.operators.row_changes import Statement, statement_from_sql
from opslake.plans import bulk, compaction, integrity
from opslake.plans.backups import FULL, BackupStore
from opslake.plans.file_edits import RANGE_WIDTH, RangePartitionedTable, edit_table
from opslake.plans.logless import LoglessBackups
from opslake.plans.table_statistics import TableStatistics
from opslake.plans.text_loading import TextLoad
from opslake.plans.tiled_tables import TiledTable
from opslake.sources.delimited import Separators
from opslake.sources.jdbc import Connection
from opslake.sources.literals import create_literal_df
from opslake.sources.tables import Table


def _rules(
    required: Sequence[str], max_lengths: Mapping[str, int] | None
) -> list[ColumnRule]:
    length_rules = [
        ColumnRule(name, max_length=limit)
        for name, limit in (max_lengths or {}).items()
    ]
    return [*(ColumnRule(name, required=True) for name in required), *length_rules]


def import_text(
    spark: SparkSession,
    table_dir: str,
    path: str,
    schema: str | None = None,
    required: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
    field_separator: str = "\t",
    row_separator: str = "\n",
    first_row: int = 1,
    last_row: int | None = None,
    max_errors: int | None = None,
    escaped: bool = False,
) -> DataFrame:
    """Append delimited text to a table, creating the table with `schema` if it does not exist.

    Invalid lines go to the table's `rejects` directory. Set `escaped` for files from `export_text`.
    """
    table = Table(spark, table_dir)
    if schema and not table.exists():
        table.declare(schema)
    return bulk.import_lines(
        path,
        table,
        _rules(required, max_lengths),
        f"{table_dir}/rejects",
        Separators(field_separator, row_separator),
        first_row,
        last_row,
        max_errors,
        escaped,
    )


def export_text(
    spark: SparkSession,
    table_dir: str,
    folder: str,
    top: int | None = None,
    field_separator: str = "\t",
    row_separator: str = "\n",
) -> DataFrame:
    """Export a table to `folder` as delimited text, optionally limited to `top` arbitrary rows."""
    df = Table(spark, table_dir).read()
    export_df = df if top is None else take_first_rows(df, top)
    export = bulk.export_text(
        export_df, folder, Separators(field_separator, row_separator)
    )
    return create_literal_df(
        spark, [(export.path, export.rows)], "path string, rows long"
    )


def import_remote(
    spark: SparkSession,
    table_dir: str,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    limit: int | None = None,
    split_by: str | None = None,
    connections: int = 8,
    properties_from_env: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create a table by copying a remote table over JDBC.

    `properties_from_env` maps each JDBC property to the environment variable that holds it, which
    keeps passwords off the command line.
    """
    properties = {
        name: os.environ[env_var]
        for name, env_var in (properties_from_env or {}).items()
    }
    connection = Connection(url, properties)
    target = Table(spark, table_dir)
    bulk.copy_remote_table(
        connection, table, target, columns, limit, split_by, connections
    )
    return target.read()


def _run_edit(
    table: Table, statement: Statement, keys: Sequence[int | None] | None
) -> DataFrame:
    version = edit_table(table, statement, keys)
    result_row = (version.number, version.notes["rows_affected"])
    return create_literal_df(
        table.spark, [result_row], "version long, rows_affected long"
    )


def update_rows(
    spark: SparkSession,
    table_dir: str,
    assignments: Mapping[str, str],
    where: str = "true",
    keys: Sequence[int | None] | None = None,
) -> DataFrame:
    """Apply Spark SQL `assignments` to the rows matching `where` and commit a new version.

    Only files containing matching rows are rewritten. For a table from `split_into_ranges`, `keys`
    restricts the statement to the key range [low, high] and prunes all other parts.
    """
    return _run_edit(
        Table(spark, table_dir), statement_from_sql(assignments, where), keys
    )


def delete_rows(
    spark: SparkSession,
    table_dir: str,
    where: str,
    keys: Sequence[int | None] | None = None,
) -> DataFrame:
    """Delete the rows matching a Spark SQL predicate and commit a new version; see `update_rows`."""
    return _run_edit(
        Table(spark, table_dir), statement_from_sql(where=where, delete=True), keys
    )


def split_into_ranges(
    spark: SparkSession,
    table_dir: str,
    target_dir: str,
    key: str,
    width: int = RANGE_WIDTH,
) -> DataFrame:
    """Copy a table, range-partitioned on an integer key for cheap edits; return counts per range."""
    partitioned_table = RangePartitionedTable(spark, target_dir)
    partitioned_table.create(Table(spark, table_dir).read(), key, width)
    return partitioned_table.read().groupBy("id_range").count()


def edit_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return what each statement affected and rewrote in a table from `split_into_ranges`."""
    return RangePartitionedTable(spark, table_dir).history()


def cluster_table(
    spark: SparkSession,
    table_dir: str,
    target_dir: str,
    keys: Sequence[str],
    files: int,
) -> DataFrame:
    """Copy a table, clustered on `keys`, and return the files scanned per lookup for each key."""
    tiled_table = TiledTable(spark, target_dir)
    tiled_table.rewrite(Table(spark, table_dir).read(), keys, files)
    return tiled_table.lookup_costs()


def look_up_rows(
    spark: SparkSession, table_dir: str, wanted: Mapping[str, Any]
) -> DataFrame:
    """Filter a table from `cluster_table` by value or [low, high] range on any clustering key."""
    return TiledTable(spark, table_dir).lookup(wanted)


def update_statistics(
    spark: SparkSession, table_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Incrementally update a table's column statistics, reading only new parts."""
    return TableStatistics(Table(spark, table_dir), columns).update()


def back_up_table(
    spark: SparkSession,
    table_dir: str,
    backup_dir: str,
    key: Sequence[str],
    full: bool = False,
) -> DataFrame:
    """Back up a table without a log: full on the first run or if `full` is set, else differential."""
    backups = LoglessBackups(BackupStore(spark, backup_dir))
    df = Table(spark, table_dir).read()
    is_full = full or not backups.store.sets(FULL)
    backup = (
        backups.full_backup(df, key) if is_full else backups.differential_backup(df)
    )
    result_row = (
        backup.position,
        backup.kind,
        backup.tables[backups.name].fingerprint.row_count,
    )
    return create_literal_df(
        spark, [result_row], "position int, kind string, records long"
    )


def restore_table(
    spark: SparkSession, table_dir: str, backup_dir: str, position: int | None = None
) -> DataFrame:
    """Restore a backup set from `back_up_table` (the latest by default) as a new table version."""
    backups = LoglessBackups(BackupStore(spark, backup_dir))
    version = backups.restore(Table(spark, table_dir), position)
    return create_literal_df(
        spark, [(version.number, version.rows)], "version long, rows long"
    )


def check_table(
    spark: SparkSession,
    table_dir: str,
    key: Sequence[str],
    max_lengths: Mapping[str, int] | None = None,
    index_dirs: Sequence[str] = (),
    mode: str = "full",
) -> DataFrame:
    """Validate a table's readability, key and length constraints, and index consistency."""
    table, *indexes = (Table(spark, folder) for folder in (table_dir, *index_dirs))
    return integrity.check_table(table, key, _rules(key, max_lengths), indexes, mode)


def compact_table(
    spark: SparkSession, table_dir: str, key: str, mode: str | None = None
) -> DataFrame:
    """Compact a table. If `mode` is omitted, choose it from the measured fragmentation."""
    table = Table(spark, table_dir)
    mode = mode or measure_table_fragmentation(table.read(), key).first().advice.lower()
    if mode != "none":
        compaction.compact(table, key, mode)
    return measure_table_fragmentation(table.read(), key)


def unused_folders(
    spark: SparkSession, table_dir: str, keep_versions: int = 2
) -> DataFrame:
    """List the directories referenced only by a table's older versions."""
    folders = Table(spark, table_dir).unused_folders(keep_versions)
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def load_text_exports(
    spark: SparkSession, folder: str, traces: str, events: str
) -> DataFrame:
    """Load CSV traces and line-delimited XML events into tables, and return every record.

    `traces` and `events` are directories or glob patterns. Malformed lines are quarantined.
    """
    return TextLoad(spark, folder).load(traces, events)
