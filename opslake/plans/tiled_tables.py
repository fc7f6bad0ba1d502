"""Multi-key clustering: a single copy of a table supports file skipping on any clustering key."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit, lower

from opslake.errors import SchemaError, VerificationError
from opslake.functions import all_true
from opslake.functions.numbers import null_to_zero
from opslake.operators import layout
from opslake.operators.ordered import with_running_total
from opslake.operators.statistics import normalize_for_comparison
from opslake.operators.tiling import with_tiles
from opslake.session import run_concurrently
from opslake.sources.tables import Part, Table, Version, part_path
from opslake.sources.workspace import scratch_space


def _normalize_key(value: Any) -> Column:
    return lower(lit(value)) if isinstance(value, str) else lit(value)


class TiledTable:
    """A table clustered by `opslake.operators.tiling`, with case-insensitive string ordering.

    A metadata table stores per-file min/max values for every clustering key.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, f"{path}/rows")
        self._ranges = Table(spark, f"{path}/file_ranges")

    def rewrite(self, source_df: DataFrame, keys: Sequence[str], files: int) -> Version:
        """Overwrite with a stored table's rows, clustered into `files` files of similar size."""
        key_columns = {name: f"_key_{index}" for index, name in enumerate(keys)}
        normalized_keys = {
            column: normalize_for_comparison(source_df.schema[name])
            for name, column in key_columns.items()
        }
        with scratch_space(self.table.spark):
            keyed_df = layout.with_row_address(source_df).withColumns(normalized_keys)
            tiled_df, files = with_tiles(keyed_df, list(normalized_keys), files)
            partitioned_df = tiled_df.drop(*layout.ROW_ADDRESS).repartitionById(
                max(files, 1), "_tile"
            )
            part = self.table.write_part(
                partitioned_df.sortWithinPartitions(*normalized_keys)
            )
        min_max_exprs = [
            expr(f"(min({key}) AS low, max({key}) AS high) AS {key}")
            for key in normalized_keys
        ]
        written_df = self.table.read_parts([part], partitioned_df.schema)
        ranges_version = self._ranges.replace(
            written_df.groupBy(
                part_path("_metadata.file_path").alias("file"), "_tile"
            ).agg(count("*").alias("rows"), *min_max_exprs)
        )
        max_file_rows = (
            self._ranges.read(ranges_version)
            .agg(null_to_zero(F.max("rows")))
            .first()[0]
        )
        if ranges_version.rows != files or max_file_rows > math.ceil(
            2 * part.rows / max(files, 1)
        ):
            raise VerificationError(
                f"{part.path} does not consist of {files} even files"
            )
        return self.table.publish(
            [part],
            partitioned_df.schema,
            keys=key_columns,
            ranges=ranges_version.number,
        )

    def _file_ranges(self, version: Version) -> DataFrame:
        return self._ranges.read(self._ranges.version(version.notes["ranges"]))

    def read(self) -> DataFrame:
        """Return all rows with their 1-based `file_number`."""
        version = self.table.version()
        df = self.table.read(version).withColumn("file_number", col("_tile") + 1)
        return df.drop("_tile", *version.notes["keys"].values())

    def lookup(self, filters: Mapping[str, Any]) -> DataFrame:
        """Return rows where each key in `filters` matches a value or inclusive `[low, high]` range.

        Files whose min/max ranges rule out a match are skipped.
        """
        version = self.table.version()
        keys = version.notes["keys"]
        if unknown_keys := sorted(filters.keys() - keys.keys()):
            raise SchemaError(
                f"the table is laid out by {list(keys)}, not by {unknown_keys}"
            )
        file_predicates, row_predicates = [], []
        for name, value in filters.items():
            low, high = map(
                _normalize_key,
                value if isinstance(value, list | tuple) else [value] * 2,
            )
            key = col(keys[name])
            file_predicates.append((key["low"] <= high) & (key["high"] >= low))
            row_predicates.append(key.between(low, high))
        candidate_files = (
            self._file_ranges(version)
            .filter(all_true(file_predicates))
            .select("file", "rows")
        )
        df = self.table.read_parts(
            [Part(*file) for file in candidate_files.collect()], version.schema
        )
        return df.filter(all_true(row_predicates)).drop("_tile", *keys.values())

    def lookup_costs(self) -> DataFrame:
        """Return the mean and maximum number of files scanned per lookup for each key.

        Distinct values are weighted equally. A single sweep-line pass over the values and file
        bounds computes all of their counts.
        """
        version = self.table.version()
        df = self.table.read(version)
        ranges = self._file_ranges(version)
        file_count = self._ranges.version(version.notes["ranges"]).rows

        def compute_key_cost(name: str) -> DataFrame:
            key = col(version.notes["keys"][name])
            sweep_events = (
                df.select(key.alias("value"), lit(0).alias("opens"))
                .distinct()
                .union(ranges.select(key["low"], lit(1)))
                .union(ranges.select(key["high"], lit(-1)))
            )
            running_counts, _ = with_running_total(
                sweep_events.dropna(), ["value", desc("opens")], "opens", "open"
            )
            return running_counts.filter(col("opens") == 0).agg(
                lit(name).alias("key_column"),
                count("*").alias("distinct_values"),
                lit(file_count).cast("long").alias("files"),
                avg("open").alias("mean_files_opened"),
                F.max("open").alias("most_files_opened"),
            )

        costs = run_concurrently(
            self.table.spark, compute_key_cost, version.notes["keys"]
        )
        return reduce(DataFrame.unionByName, costs)
