"""Validate key, nullability, range and length constraints, which Parquet does not enforce."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    lit,
    octet_length,
    struct,
    when,
)

from opslake.functions import any_true, any_null
from opslake.functions.text import unpadded_length
from opslake.operators.compare import diff_row_counts
from opslake.operators.joins import skew_join
from opslake.operators.nested import unnest
from opslake.operators.ordered import first_per_group
from opslake.sources.workspace import stage

INT32_RANGE = (-(2**31), 2**31 - 1)


@dataclass(frozen=True)
class ColumnRule:
    """The constraints declared for a column. Trailing spaces do not count toward `max_length`."""

    name: str
    required: bool = False
    value_range: tuple[int, int] | None = None
    max_length: int | None = None

    def is_missing(self) -> Column:
        """Whether a required value is null."""
        return col(self.name).isNull() if self.required else lit(False)

    def is_out_of_range(self) -> Column:
        """Check whether the value is outside the range of its declared numeric type."""
        return (
            ~col(self.name).between(*self.value_range)
            if self.value_range
            else lit(False)
        )

    def is_too_long(self) -> Column:
        """Check whether the string exceeds its declared length."""
        if self.max_length is None:
            return lit(False)
        # Check the byte length first: it needs no decoding and rules out nearly every value.
        may_exceed = octet_length(self.name) > self.max_length
        return may_exceed & (unpadded_length(self.name) > self.max_length)


def column_violations(
    df: DataFrame, rules: Sequence[ColumnRule], identify_by: Sequence[str]
) -> DataFrame:
    """Return one row per invalid value, with the `identify_by` columns of its source row."""

    def classify_violation(rule: ColumnRule) -> Column:
        return (
            when(rule.is_missing(), "null")
            .when(rule.is_out_of_range(), "out_of_range")
            .when(rule.is_too_long(), "too_long")
        )

    def build_violation(rule: ColumnRule) -> Column:
        value = col(rule.name).cast("string")
        details = struct(
            lit(rule.name).alias("column_name"),
            classify_violation(rule).alias("violation"),
            value.alias("bad_value"),
            when(rule.is_too_long(), unpadded_length(value)).alias("value_length"),
        )
        return when(classify_violation(rule).isNotNull(), details)

    invalid_df = df.filter(
        any_true(classify_violation(rule).isNotNull() for rule in rules)
    )
    violations_df = unnest(invalid_df, array(*map(build_violation, rules)), "_finding")
    return violations_df.select(*identify_by, "_finding.*")


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return null or duplicate keys with their total and distinct row counts.

    Keys are counted first, so only rows with invalid keys are compared in full.
    """
    duplicates_df = skew_join(
        df, stage(find_invalid_keys(df, key).select(*key)), key, "semi"
    )
    invalid_df = df.filter(any_null(key)).unionByName(duplicates_df)
    row_counts = invalid_df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = row_counts.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    violation = when(any_null(key), "null_key").otherwise("duplicate")
    return key_counts.select(
        *key, violation.alias("violation"), "row_count", "distinct_rows"
    )


def find_invalid_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return null or duplicate keys with their `row_count`, reading only the key columns."""
    key_counts = df.groupBy(*key).agg(count("*").alias("row_count"))
    return key_counts.filter(any_null(key) | (col("row_count") > 1))


def drop_duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove exact duplicates. Only rows that share a key are compared in full."""
    invalid_keys = stage(find_invalid_keys(df, key).select(*key))
    unique_df = skew_join(df, invalid_keys, key, "anti")
    return unique_df.unionByName(skew_join(df, invalid_keys, key, "semi").distinct())


def enforce_key(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return one row per non-null key, and the distinct rejected rows with their `copies` count.

    For duplicate keys, keeps the first row when sorted by the other columns from left to right.
    """
    invalid_keys = stage(find_invalid_keys(df, key).select(*key))
    non_null_df = df.filter(~any_null(key))
    duplicates_df = skew_join(non_null_df, invalid_keys, key, "semi")
    deduped_df = first_per_group(
        duplicates_df, key, [asc_nulls_last(name) for name in df.columns]
    )
    valid_df = skew_join(non_null_df, invalid_keys, key, "anti").unionByName(deduped_df)
    rejected_df = diff_row_counts(
        df.filter(any_null(key)).unionByName(duplicates_df), deduped_df
    )
    return valid_df.select(*df.columns), rejected_df.withColumnRenamed(
        "surplus", "copies"
    )
