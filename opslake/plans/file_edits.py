"""Copy-on-write updates and deletes for large tables, rewriting only files with matching rows.

An initial scan finds the matching files. It reads only the predicate's columns, and Parquet
statistics let it skip most of the data. The new version shares all other files with the previous
version and is published only once it is complete.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import PurePosixPath
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, substring_index
from pyspark.sql.types import IntegralType, StructType

from opslake.errors import SchemaError, VerificationError
from opslake.functions import named
from opslake.functions.numbers import null_to_zero, integer_divide
from opslake.operators import layout
from opslake.operators.joins import skew_join
from opslake.operators.row_changes import (
    Delete,
    Statement,
    apply_statements,
    statement_from_sql,
)
from opslake.sources.literals import create_literal_df
from opslake.sources.tables import Part, Table, Version, part_path

KeyRange = tuple[int | None, int | None]
PartWriter = Callable[[DataFrame], list[Part]]

RANGE_WIDTH = 1_000_000
_RANGE_COLUMN = "id_range"
# Spark's partition directory name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EDIT_METRICS = ("rows_affected", "parts_searched", "files_rewritten")


@dataclass(frozen=True)
class StagedFileEdit:
    """The result of a statement, written but not yet published."""

    kept: list[Part]
    replaced: list[Part]
    written: list[Part]
    counts: dict[str, int]

    @property
    def notes(self) -> dict[str, Any]:
        """The metrics and replaced file paths to record in the new version."""
        return {**self.counts, "replaced_files": [file.path for file in self.replaced]}


def _count_rows_by_path(stored_df: DataFrame, path: Column) -> list[Part]:
    return [Part(*row) for row in sorted(stored_df.groupBy(path).count().collect())]


def _file_path() -> Column:
    return part_path("_metadata.file_path")


def prepare_edit(
    table: Table,
    source: Version,
    statement: Statement,
    candidate_parts: Sequence[Part],
    write_parts: PartWriter,
) -> StagedFileEdit:
    """Apply a statement to the files in `candidate_parts` that contain matching rows.

    `write_parts` receives the edited contents of those files, including `layout.ROW_ADDRESS`.
    """
    matched_df = table.read_parts(candidate_parts, source.schema).filter(
        lit(statement.where)
    )
    match_counts = (
        {file.path: file.rows for file in _count_rows_by_path(matched_df, _file_path())}
        if candidate_parts
        else {}
    )
    metrics = dict(
        zip(
            _EDIT_METRICS,
            (sum(match_counts.values()), len(candidate_parts), len(match_counts)),
        )
    )
    if not match_counts:
        return StagedFileEdit(list(source.parts), [], [], metrics)
    affected_paths = {
        *match_counts,
        *(
            str(parent)
            for path in match_counts
            for parent in PurePosixPath(path).parents
        ),
    }
    affected_parts = [part for part in source.parts if part.path in affected_paths]
    files = _count_rows_by_path(
        table.read_parts(affected_parts, source.schema), _file_path()
    )
    replaced_files = [file for file in files if file.path in match_counts]
    original_df = layout.with_row_address(
        table.read_parts(replaced_files, source.schema)
    )
    new_parts = write_parts(apply_statements(original_df, {"edit": statement}))
    removed_count = sum(file.rows for file in replaced_files) - sum(
        part.rows for part in new_parts
    )
    if removed_count != metrics["rows_affected"] * isinstance(statement, Delete):
        raise VerificationError(
            f"an edit of {table.path} matched other rows the second time"
        )
    retained_parts = [
        part for part in (*source.parts, *files) if part.path not in affected_paths
    ]
    return StagedFileEdit(retained_parts, replaced_files, new_parts, metrics)


def edit_table(
    table: Table, statement: Statement, keys: KeyRange | None = None
) -> Version:
    """Run a statement on any stored table, recording metrics like `rows_affected` in the version."""
    source = table.version()
    if "range_key" in source.notes:
        return RangePartitionedTable(table.spark, table.path).run(statement, keys)
    if keys:
        raise SchemaError(f"the table at {table.path} is not kept in ranges of a key")

    def write_parts(df: DataFrame) -> list[Part]:
        return [table.write_part(df.drop(*layout.ROW_ADDRESS))]

    edit = prepare_edit(table, source, statement, source.parts, write_parts)
    return table.publish(
        [*edit.kept, *edit.written], source.schema, source.number, **edit.notes
    )


def _range_name(part: Part) -> str:
    return part.path.split("/")[1].removeprefix(f"{_RANGE_COLUMN}=")


def _range_id(key: str, width: int) -> Column:
    return integer_divide(named(key), width) - (named(key) % width < 0).cast("int")


class RangePartitionedTable:
    """A table range-partitioned on an integer key, with a separate partition for null keys.

    A statement on a key range prunes other partitions without listing their files. A large
    partition spans several sorted files, and an edit rewrites only those with matching rows.
    Version 0 is the initial load, and all versions remain readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def _write(
        self, df: DataFrame, schema: StructType, key: str, width: int
    ) -> list[Part]:
        sorted_df = layout.range_partition_by_key(
            df.withColumn(_RANGE_COLUMN, _range_id(key, width)), [_RANGE_COLUMN, key]
        )
        output_part = self.table.write_part(
            sorted_df.drop(*layout.ROW_ADDRESS), [_RANGE_COLUMN]
        )
        return _count_rows_by_path(
            self.table.read_parts([output_part], schema),
            substring_index(_file_path(), "/", 2),
        )

    def create(
        self, stored_df: DataFrame, key: str, width: int = RANGE_WIDTH
    ) -> Version:
        """Create the table from another stored table, with `width` consecutive keys per partition."""
        self.table.require_absent()
        if (
            not isinstance(stored_df.schema[key].dataType, IntegralType)
            or _RANGE_COLUMN in stored_df.columns
        ):
            raise SchemaError(
                f"ranges need an integer key, and no column named {_RANGE_COLUMN}"
            )
        parts = self._write(
            layout.with_row_address(stored_df), stored_df.schema, key, width
        )
        return self.table.publish(
            parts, stored_df.schema, 0, range_key=key, width=width, touched={}
        )

    def last_version(self) -> int:
        """Return the latest version number, which equals the number of statements run."""
        return self.table.version().number - 1

    def run(
        self, statement: Statement, keys: KeyRange | None = None, name: str = ""
    ) -> Version:
        """Run a statement, optionally restricted to the inclusive key range `keys`.

        A `None` endpoint is unbounded. A row whose key changes moves to its new partition.
        """
        source = self.table.version()
        key, width, candidate_parts = (
            source.notes["range_key"],
            source.notes["width"],
            source.parts,
        )
        if keys:
            lower_bound = -(2**63) if keys[0] is None else keys[0]
            upper_bound = 2**63 - 1 if keys[1] is None else keys[1]
            in_range = named(key).between(lower_bound, upper_bound)
            statement = replace(statement, where=in_range & lit(statement.where))
            non_null_parts = (
                part for part in candidate_parts if _range_name(part) != _NULL_PARTITION
            )
            range_ids = range(lower_bound // width, upper_bound // width + 1)
            candidate_parts = [
                part for part in non_null_parts if int(_range_name(part)) in range_ids
            ]

        def write_parts(df: DataFrame) -> list[Part]:
            return self._write(df, source.schema, key, width)

        edit = prepare_edit(self.table, source, statement, candidate_parts, write_parts)
        modified_ranges = dict.fromkeys(
            map(_range_name, edit.replaced + edit.written), source.number
        )
        notes = {
            "range_key": key,
            "width": width,
            "touched": source.notes["touched"] | modified_ranges,
        }
        notes |= edit.notes | ({"statement": name} if name else {})
        return self.table.publish(
            edit.kept + edit.written, source.schema, source.number, **notes
        )

    def run_script(self, script: Mapping[str, Mapping[str, Any]]) -> None:
        """Run named statements in order, resuming after the last one applied.

        Each entry holds the arguments for `statement_from_sql` and an optional `keys` range.
        """
        names = list(script)
        last_applied = self.table.latest_note("statement")
        for name in names[
            names.index(last_applied) + 1 if last_applied in names else 0 :
        ]:
            statement_kwargs = dict(script[name])
            keys = statement_kwargs.pop("keys", None)
            self.run(statement_from_sql(**statement_kwargs), keys, name)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (the latest by default), adding `id_range` and `written_in` columns.

        `written_in` is the last version that matched a row in the partition or moved one into it.
        """
        snapshot = self.table.version(None if version is None else version + 1)
        modified_ranges = snapshot.notes["touched"]
        arrays = [
            pa.array(modified_ranges, "string"),
            pa.array(modified_ranges.values(), "int32"),
        ]
        range_versions = self.table.spark.createDataFrame(
            pa.table(arrays, ["_range", "written_in"])
        )
        range_id = _range_id(snapshot.notes["range_key"], snapshot.notes["width"])
        range_name = coalesce(range_id.cast("string"), lit(_NULL_PARTITION))
        df = self.table.read(snapshot).withColumns(
            {_RANGE_COLUMN: range_id, "_range": range_name}
        )
        versioned_df = skew_join(df, range_versions, ["_range"], "left").drop("_range")
        return versioned_df.withColumn("written_in", null_to_zero("written_in"))

    def history(self) -> DataFrame:
        """Return each statement's `version`, affected row count, and scan and rewrite metrics."""
        versions = range(1, self.last_version() + 1)
        version_notes = (
            (version, self.table.version(version + 1).notes) for version in versions
        )
        rows = [
            (version, *map(notes.get, ("statement", *_EDIT_METRICS)))
            for version, notes in version_notes
        ]
        metrics_schema = ", ".join(f"{name} long" for name in _EDIT_METRICS)
        return create_literal_df(
            self.table.spark, rows, f"version int, statement string, {metrics_schema}"
        )
