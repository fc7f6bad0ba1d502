"""Clustered and secondary indexes implemented as files sorted by key."""

import hashlib
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, struct

from opslake.errors import VerificationError
from opslake.functions import all_true
from opslake.operators import layout
from opslake.operators.joins import skew_join
from opslake.operators.statistics import normalize_for_comparison
from opslake.sources.tables import Part, Table, Version, part_path
from opslake.sources.workspace import scratch_space

POINT_LOOKUP_ROWS = 100


class SortedTable:
    """A table whose files are range-partitioned and sorted by a case-insensitive key.

    The lowercased key is stored alongside the values, so a lookup is a plain comparison that can be
    pushed down to Parquet statistics. A second table stores each file's key range.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, f"{path}/rows")
        self._ranges = Table(spark, f"{path}/file_ranges")

    def rewrite(
        self, source_df: DataFrame, key: Sequence[str], files: int | None = None
    ) -> Version:
        """Overwrite the table with the rows of a file-backed DataFrame, sorted by the key."""
        return self._write(
            layout.with_row_address(source_df), key, source_df.columns, files
        )

    def _write(
        self,
        addressed_df: DataFrame,
        key: Sequence[str],
        columns: Sequence[str],
        files: int | None,
        **notes: Any,
    ) -> Version:
        sort_key = {
            f"_key_{name}": normalize_for_comparison(addressed_df.schema[name])
            for name in key
        }
        sorted_df = layout.range_partition_by_key(
            addressed_df.withColumns(sort_key), list(sort_key), files
        )
        sorted_df = sorted_df.select(*columns, *sort_key)
        part = self.table.write_part(sorted_df)
        written_df = self.table.read_parts([part], sorted_df.schema)
        with scratch_space(self.table.spark):
            ranked_files_df = layout.rank_files(
                layout.file_ranges(written_df, struct(*sort_key))
            )
            ranges_version = self._ranges.replace(
                ranked_files_df.withColumn("file", part_path("file"))
            )
        if layout.has_overlapping_files(self._ranges.read(ranges_version)):
            raise VerificationError(f"the key ranges of the files in {part.path} cross")
        return self.table.publish(
            [part],
            sorted_df.schema,
            sort_key=list(sort_key),
            ranges=ranges_version.number,
            **notes,
        )

    def file_ranges(self, version: Version | None = None) -> DataFrame:
        """Return each file with its `low` and `high` key and its `file_rank`."""
        notes = (version or self.table.version()).notes
        return self._ranges.read(self._ranges.version(notes["ranges"]))

    def read_with_file_rank(self) -> DataFrame:
        """Read all rows, adding the rank of each row's file in key order."""
        version = self.table.version()
        df = self.table.read(version).withColumn(
            "file", part_path("_metadata.file_path")
        )
        ranks_df = self.file_ranges(version).select("file", "file_rank")
        return skew_join(df, ranks_df, ["file"]).drop(
            "file", *version.notes["sort_key"]
        )

    def lookup(self, *values: Any) -> DataFrame:
        """Return the rows whose leading key columns equal `values`, pruning files by key range."""
        version = self.table.version()
        sort_key = version.notes["sort_key"]
        lookup_key = {
            name: lower(lit(value)) if isinstance(value, str) else lit(value)
            for name, value in zip(sort_key[: len(values)], values, strict=True)
        }

        def get_prefix(key: Column | dict[str, Column]) -> Column:
            return struct(*(key[name].alias(name) for name in lookup_key))

        is_in_range = get_prefix(lookup_key).between(
            get_prefix(col("low")), get_prefix(col("high"))
        )
        files = (
            self.file_ranges(version)
            .filter(is_in_range)
            .select("file", "rows")
            .collect()
        )
        candidates_df = self.table.read_parts(
            [Part(*file) for file in files], version.schema
        )
        return candidates_df.filter(
            all_true(col(name) == lookup_key[name] for name in lookup_key)
        ).drop(*sort_key)


class SecondaryIndex(SortedTable):
    """A sorted copy of selected columns, where each entry points to its row in the base files."""

    def build(
        self,
        base_df: DataFrame,
        key: Sequence[str],
        include: Sequence[str] = (),
        files: int | None = None,
    ) -> Version:
        """Index a file-backed table. The index is valid only while its files stay the same."""
        columns = list(dict.fromkeys([*key, *include, *layout.ROW_ADDRESS]))
        return self._write(
            layout.with_row_address(base_df),
            key,
            columns,
            files,
            base=_hash_input_files(base_df),
        )

    def fetch(
        self, base_df: DataFrame, *values: Any, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return base rows by key, skipping the base table if the index covers all `columns`."""
        if self.table.notes()["base"] != _hash_input_files(base_df):
            raise VerificationError(
                f"the index at {self.table.path} was built on other files"
            )
        columns = columns or base_df.columns
        entries_df = self.lookup(*values)
        if set(columns) <= set(entries_df.columns):
            return entries_df.select(*columns)
        candidates_df = layout.with_row_address(
            base_df.filter(_build_pushdown_filter(entries_df, base_df.columns))
        )
        return candidates_df.join(entries_df, list(layout.ROW_ADDRESS), "semi").select(
            *columns
        )


def _build_pushdown_filter(
    entries_df: DataFrame, base_columns: Sequence[str]
) -> Column:
    """Build a predicate that keeps the index entries' base rows and lets Parquet skip other data.

    It always filters by file ID. For small lookups it also filters by value, to skip pages too.
    """
    head_rows = entries_df.take(POINT_LOOKUP_ROWS + 1)
    if len(head_rows) > POINT_LOOKUP_ROWS:
        files = entries_df.select("_file_id").distinct().collect()
        return layout.file_id().isin([file_id for (file_id,) in files])
    filter_columns = {"_file_id": layout.file_id()} | {
        name: col(name)
        for name, dtype in entries_df.dtypes
        if name in base_columns and dtype in ("int", "bigint", "string")
    }
    values = {name: {entry[name] for entry in head_rows} for name in filter_columns}
    return all_true(
        filter_columns[name].isin(values[name])
        for name in filter_columns
        if None not in values[name]
    )


def _hash_input_files(df: DataFrame) -> str:
    return hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()
