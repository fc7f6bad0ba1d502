"""Check a stored table for file corruption, constraint violations and index inconsistencies."""

from collections import Counter
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from opslake.functions import any_true, any_null
from opslake.functions.numbers import null_to_zero
from opslake.operators.compare import fingerprint_aggregates
from opslake.operators.constraints import ColumnRule
from opslake.sources import files
from opslake.sources.literals import create_literal_df
from opslake.sources.tables import Part, Table, Version, part_path

MODES = ("full", "no_indexes", "physical_only")


def check_table(
    table: Table,
    key_cols: Sequence[str],
    rules: Sequence[ColumnRule],
    indexes: Sequence[Table] = (),
    mode: str = "full",
) -> DataFrame:
    """Run read-only integrity checks and return the number of `findings` for each.

    An index is a table expected to contain a subset of the columns for every row. `unreadable_files`
    and `lost_rows` are reported only when nonzero; the other checks then cover only intact files.
    """
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {MODES}")
    metrics = {
        "null_key": count_if(any_null(key_cols)),
        "too_long": count_if(any_true(rule.is_too_long() for rule in rules)),
    }
    table_df, findings, corruption = _scan_table(
        table, {} if mode == "physical_only" else metrics
    )
    for index in indexes if mode == "full" else ():
        index_df, _, index_corruption = _scan_table(index, {})
        check_duplicates = "duplicate_key" not in findings and set(key_cols) <= set(
            index_df.columns
        )
        findings.update(
            _check_index(table_df, index_df, key_cols if check_duplicates else ())
        )
        corruption += index_corruption
    if mode != "physical_only" and "duplicate_key" not in findings:
        key_counts = table_df.groupBy(*key_cols).agg(F.count("*").alias("held"))
        findings["duplicate_key"] = key_counts.agg(_count_duplicates(key_cols)).first()[
            0
        ]
    counts = [*findings.items(), *corruption.items()]
    return create_literal_df(table.spark, counts, "check_name string, findings long")


def _count_duplicates(key_cols: Sequence[str]) -> Column:
    return null_to_zero(
        F.sum(when(~any_null(key_cols) & (col("held") > 1), col("held") - 1))
    )


def _check_index(
    table_df: DataFrame, index_df: DataFrame, key_cols: Sequence[str]
) -> dict[str, int]:
    """Count missing and extra index entries, plus duplicates of any `key_cols`, in one scan."""
    common_cols = [name for name in index_df.columns if name in table_df.columns]
    combined_df = table_df.select(*common_cols, lit(1).alias("held")).union(
        index_df.select(*common_cols, lit(0))
    )
    count_diff = 2 * F.sum("held") - F.count("*")
    mismatches = {"missing_in_index": count_diff, "extra_in_index": -count_diff}
    counts_df = combined_df.groupBy(*common_cols).agg(
        F.sum("held").alias("held"),
        *(greatest(expr, lit(0)).alias(name) for name, expr in mismatches.items()),
    )
    totals = [null_to_zero(F.sum(name)).alias(name) for name in mismatches]
    if key_cols:
        counts_df = counts_df.groupBy(*key_cols).agg(
            F.sum("held").alias("held"), *totals
        )
        totals.append(_count_duplicates(key_cols).alias("duplicate_key"))
    return counts_df.agg(*totals).first().asDict()


def _scan_table(
    table: Table, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Counter, Counter]:
    """Decode every value and return the rows of intact files, their metrics, and corruption counts."""

    def compute_metrics(df: DataFrame) -> Counter:
        totals = df.agg(*fingerprint_aggregates(df.columns), *metrics.values())
        row_count, _, *values = totals.first()
        return Counter({"rows_read": row_count, **dict(zip(metrics, values))})

    version = table.version()
    existing_parts = [
        part
        for part in version.parts
        if files.exists(table.spark, table.location(part))
    ]
    readable_df = table.read_parts(
        existing_parts, version.schema, ignoreCorruptFiles=True
    )
    if (findings := compute_metrics(readable_df))["rows_read"] == version.rows:
        return table.read(version), findings, Counter()
    intact_files = _find_intact_files(table, version, readable_df)
    intact_df = table.read_parts(intact_files, version.schema)
    lost_rows = version.rows - sum(file.rows for file in intact_files)
    corruption = +Counter(
        unreadable_files=len(readable_df.inputFiles()) - len(intact_files),
        lost_rows=lost_rows,
    )
    return intact_df, compute_metrics(intact_df), corruption


def _find_intact_files(
    table: Table, version: Version, readable_df: DataFrame
) -> list[Part]:
    """Return the files whose decoded row count matches the row count in their footer."""
    per_file = readable_df.groupBy(part_path("_metadata.file_path").alias("file"))
    footer_counts = dict(per_file.count().collect())
    fingerprints = per_file.agg(*fingerprint_aggregates(readable_df.columns)).collect()
    intact_files = [
        Part(file, count)
        for file, count, _ in fingerprints
        if count == footer_counts[file]
    ]
    # A file with no readable rows is either empty or has a missing or corrupt footer.
    zero_row_files = {
        file.rpartition("/data/")[2] for file in readable_df.inputFiles()
    } - set(footer_counts)
    return intact_files + [
        Part(file, 0)
        for file in zero_row_files
        if _is_readable(table, version, Part(file, 0))
    ]


def _is_readable(table: Table, version: Version, file: Part) -> bool:
    try:
        table.read_parts([file], version.schema).count()
    except (Py4JJavaError, PySparkException):
        return False
    # Spark silently skips zero-byte files.
    return files.size_in_bytes(table.spark, table.location(file)) > 0
