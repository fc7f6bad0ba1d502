"""Compare tables as multisets: row order is ignored and duplicates are counted."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, substring, unhex, xxhash64

from opslake.errors import VerificationError
from opslake.functions import named
from opslake.functions.numbers import null_to_zero
from opslake.operators.joins import skew_join
from opslake.session import run_concurrently
from opslake.sources.delimited import to_text
from opslake.sources.workspace import stage


class Fingerprint(NamedTuple):
    """A row count and checksum, independent of row order and file layout."""

    row_count: int
    checksum: str


EMPTY_FINGERPRINT = Fingerprint(0, "0")


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash, cast to decimal to avoid overflow when summed.

    Spark's hash skips nulls, so each value is hashed together with an is-null flag.
    """
    hash_inputs = [
        expr for name in columns for expr in (named(name).isNull(), named(name))
    ]
    return xxhash64(*hash_inputs).cast("decimal(28,0)")


def fingerprint_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build the `Fingerprint` aggregates. Uses a sum because duplicates cancel out under XOR."""
    checksum = null_to_zero(F.sum(row_hash(columns)))
    return [F.count("*").alias("row_count"), checksum.cast("string").alias("checksum")]


def fingerprint(rows: DataFrame) -> Fingerprint:
    """Compute the row count and checksum with a full scan of all columns."""
    return Fingerprint(*rows.agg(*fingerprint_aggregates(rows.columns)).first())


def compute_fingerprints(
    tables: Sequence[DataFrame], label: Column
) -> list[dict[str, Fingerprint]]:
    """Fingerprint each table, grouped by a low-cardinality `label`, in a single query."""
    hashed_dfs = (
        df.select(lit(index), label, row_hash(df.columns)).toDF(
            "place", "label", "hash"
        )
        for index, df in enumerate(tables)
    )
    grouped = reduce(DataFrame.union, hashed_dfs).groupBy("place", "label")
    fingerprints = [{} for _ in tables]
    for index, name, count, checksum in grouped.agg(
        F.count("*"), F.sum("hash")
    ).collect():
        fingerprints[index][name] = Fingerprint(count, str(checksum))
    return fingerprints


def require_same_rows(expected: DataFrame, actual: DataFrame, description: str) -> None:
    """Raise `VerificationError` if the fingerprints differ. Neither input is shuffled."""
    dfs = [expected, actual.select(*map(named, expected.columns))]
    expected_fingerprint, actual_fingerprint = run_concurrently(
        expected.sparkSession, fingerprint, dfs
    )
    if expected_fingerprint != actual_fingerprint:
        raise VerificationError(
            f"{description} has {actual_fingerprint} instead of {expected_fingerprint}"
        )


def diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ, with `surplus` as left count minus right count."""
    added = left.withColumn("surplus", lit(1))
    removed = right.withColumn("surplus", lit(-1))
    return net_surplus(added.unionByName(removed))


def diff_row_counts_sparse(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute `diff_row_counts` for stored tables with few differences.

    Counts 128-bit row digests first, then shuffles only the rows whose digest counts differ.
    """
    digest = substring(unhex(sha2(to_text(struct("*"), left.schema), 256)), 1, 16)
    hashed_dfs = [
        df.select(*left.columns).withColumn("_digest", digest) for df in (left, right)
    ]
    digest_diff = stage(diff_row_counts(*(df.select("_digest") for df in hashed_dfs)))
    candidates = (
        skew_join(df, digest_diff, ["_digest"], "semi").drop("_digest")
        for df in hashed_dfs
    )
    return diff_row_counts(*candidates)


def net_surplus(signed: DataFrame) -> DataFrame:
    """Sum `surplus` across identical rows and drop those that net to zero."""
    value_cols = [named(name) for name in signed.columns if name != "surplus"]
    net_df = signed.groupBy(*value_cols).agg(F.sum("surplus").alias("surplus"))
    return net_df.filter(col("surplus") != 0)
