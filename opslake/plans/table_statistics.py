"""Incrementally maintain a stored table's statistics by reading only new data."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from opslake.errors import SchemaError
from opslake.operators import sketches
from opslake.sources.tables import Table, Version, part_path


class TableStatistics:
    """Statistics for selected columns (all by default), stored under the table's directory.

    Parts are immutable, so each is summarized only once. An update merges the summaries of the
    current version's parts, ignoring those of parts removed by a delete or rewrite.
    """

    def __init__(self, table: Table, columns: Sequence[str] | None = None):
        self._table, self._columns = table, columns
        self.summaries = Table(table.spark, f"{table.path}/statistics/summaries")
        self.history = Table(table.spark, f"{table.path}/statistics/history")

    def update(self) -> DataFrame:
        """Return statistics for the current version, computing them if necessary.

        New statistics are appended to `history` with the `table_version` and its `load_number`.
        """
        version = self._table.version()
        column_names = self._columns or version.schema.names
        if unknown_columns := sorted(set(column_names) - set(version.schema.names)):
            raise SchemaError(
                f"the table at {self._table.path} has no columns {unknown_columns}"
            )
        schema = StructType([version.schema[name] for name in column_names])
        metadata = {"table_version": version.number, "columns": schema.simpleString()}
        if self.history.notes() != metadata:
            self._summarize_new_parts(version, schema)
            paths = pa.table(
                {"part": pa.array([part.path for part in version.parts], "string")}
            )
            current_summaries = self.summaries.read().join(
                self._table.spark.createDataFrame(paths), "part"
            )
            statistics = sketches.merge_summaries(
                current_summaries, schema.names
            ).select(
                lit(version.number).alias("table_version"),
                lit(version.notes.get("load_number")).cast("int").alias("load_number"),
                "*",
            )
            if not self.history.exists():
                self.history.declare(statistics.schema)
            self.history.append(statistics, **metadata)
        latest = self.history.version()
        return self.history.read_parts(latest.parts[-1:], latest.schema)

    def _summarize_new_parts(self, version: Version, schema: StructType) -> None:
        columns = schema.simpleString()
        if self.summaries.notes().get("columns") != columns:
            self.summaries.declare(sketches.SUMMARY_SCHEMA, replace=True)
        known_paths = set(self.summaries.notes().get("summarized", ()))
        new_parts = [part for part in version.parts if part.path not in known_paths]

        def summarize_at_depth(depth: int) -> DataFrame:
            parts_at_depth = [
                part for part in new_parts if part.path.count("/") == depth
            ]
            part_col = substring_index(part_path("_metadata.file_path"), "/", depth + 1)
            return sketches.summarize(
                self._table.read_parts(parts_at_depth, schema), part_col
            )

        if new_parts:
            new_summaries = reduce(
                DataFrame.union,
                map(summarize_at_depth, {part.path.count("/") for part in new_parts}),
            )
            summarized_paths = sorted(
                known_paths.union(part.path for part in new_parts)
            )
            self.summaries.append(
                new_summaries, columns=columns, summarized=summarized_paths
            )
