"""Diff two large tables without a change log, shuffling only rows in mismatched hash buckets.

Keys are hashed into leaves, which are grouped into branches. A node's checksum is the sum of its
row hashes, so it is independent of row order and file layout. Tables are compared top-down, and
row-level comparison is limited to leaves whose checksums differ.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    count_if,
    create_map,
    explode,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from opslake.functions import named
from opslake.operators import changes
from opslake.operators.compare import row_hash
from opslake.operators.joins import skew_join
from opslake.sources.workspace import stage

BRANCH, LEAF = "branch", "leaf"
ROWS_PER_LEAF = 32
LEAF_BITS = 8
# With at most 2^27 leaves, any set of nodes fits in a 16 MB bitmap, small enough to broadcast.
MAX_BRANCHES = 2**19
_COPIES_PER_CHUNK = 2**16


@dataclass(frozen=True)
class ChecksumTree:
    """A mapping from table keys to tree nodes. Both sides of a comparison must use the same tree.

    If the last key column is an integer, its lowest `shift` bits are ignored. Adjacent ids then
    share nodes, so changing a range of ids does not affect the rest of the tree.
    """

    key: Sequence[str]
    branches: int
    shift: int | None = None

    @classmethod
    def fitted(
        cls, df: DataFrame, key: Sequence[str], rows_per_leaf: int = ROWS_PER_LEAF
    ) -> "ChecksumTree":
        """Size a tree for about `rows_per_leaf` rows per leaf, or more for very large tables."""
        is_integer_key = isinstance(df.schema[key[-1]].dataType, IntegralType)
        quartiles_expr = percentile_approx(named(key[-1]), [0.25, 0.75], 100)
        count, quartiles = df.agg(
            F.count("*"), quartiles_expr if is_integer_key else lit(None)
        ).first()
        branches = min(count // (rows_per_leaf << LEAF_BITS) + 1, MAX_BRANCHES)
        if not quartiles:
            return cls(list(key), branches)
        ids_per_leaf = 2 * (quartiles[1] - quartiles[0]) * rows_per_leaf // count
        return cls(
            list(key), branches, min((ids_per_leaf >> 1).bit_length(), 63 - LEAF_BITS)
        )

    def _stretch(self, extra_shift: int) -> Column:
        *leading_cols, last_col = map(named, self.key)
        if self.shift is not None:
            last_col = shiftright(last_col.cast("long"), self.shift + extra_shift)
        return xxhash64(*leading_cols, last_col, lit(extra_shift))

    def node(self, level: str) -> Column:
        """Return a row's branch or leaf id."""
        branch = pmod(self._stretch(LEAF_BITS), self.branches)
        leaf = shiftleft(branch, LEAF_BITS) + pmod(self._stretch(0), 1 << LEAF_BITS)
        return leaf if level == LEAF else branch

    def _terms(self, df: DataFrame, level: str) -> DataFrame:
        checksum = row_hash(df.columns).alias("checksum")
        return df.select(
            self.node(level).alias("node"), lit(1).alias("row_count"), checksum
        )

    def checksums(self, df: DataFrame) -> DataFrame:
        """Compute `row_count` and `checksum` per `level` and non-empty `node` in one scan."""
        leaves = _sum_by_keys(self._terms(df, LEAF), "node")
        node_by_level = create_map(lit(LEAF), "node", lit(BRANCH), _branch_of_leaf())
        levels = leaves.select(
            explode(node_by_level).alias("level", "node"), "row_count", "checksum"
        )
        return _sum_by_keys(levels, "level", "node")

    def _differing(self, df: DataFrame, checksums: DataFrame, level: str) -> DataFrame:
        expected = checksums.filter(col("level") == level)
        negated = expected.select("node", -col("row_count"), -col("checksum"))
        deltas = _sum_by_keys(self._terms(df, level).union(negated), "node")
        nodes = deltas.filter((col("row_count") != 0) | (col("checksum") != 0))
        word, bit = _bitmap_position(col("node"))
        return stage(nodes.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits")))

    def differing_leaves(self, df: DataFrame, checksums: DataFrame) -> DataFrame:
        """Return the leaves where `df` does not match `checksums`, as a bitmap for `rows_in`."""
        branches = self._differing(df, checksums, BRANCH)
        if branches.isEmpty():
            return branches
        candidate_df = _filter_by_bitmap(df, self.node(BRANCH), branches)
        return self._differing(
            candidate_df,
            _filter_by_bitmap(checksums, _branch_of_leaf(), branches),
            LEAF,
        )

    def rows_in(self, df: DataFrame, leaves: DataFrame) -> DataFrame:
        """Filter to rows whose leaf is set in the `leaves` bitmap, without a shuffle."""
        return _filter_by_bitmap(df, self.node(LEAF), leaves)

    def differences(
        self, old_df: DataFrame, checksums: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        """Compute `diff_by_key` for two stored tables, using the old table's `checksums`."""
        new_df = new_df.select(*map(named, old_df.columns))
        leaves = self.differing_leaves(new_df, checksums)
        return diff_by_key(
            self.rows_in(old_df, leaves), self.rows_in(new_df, leaves), self.key
        )


def _branch_of_leaf() -> Column:
    return shiftright("node", LEAF_BITS)


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("row_count", "checksum"))
    return df.groupBy(*keys).agg(*sums)


def _bitmap_position(node: Column) -> tuple[Column, Column]:
    bit = call_function("shiftleft", lit(1).cast("long"), (node % 64).cast("int"))
    return shiftright(node, 6), bit


def _filter_by_bitmap(df: DataFrame, node: Column, bitmap: DataFrame) -> DataFrame:
    word, bit = _bitmap_position(node)
    is_set = (word == col("_word")) & (col("_bits").bitwiseAND(bit) != 0)
    return df.join(broadcast(bitmap), is_set, "semi")


def _with_key_struct(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the key columns as a `_key` struct for null-safe comparison."""
    return df.withColumn("_key", struct(*map(named, key)))


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return change records for each key whose rows or row counts differ between two tables.

    Each distinct new row of a changed key has a `copies` count and an `op`: I if the key is absent
    from the old table, otherwise U. A deleted key produces one D record with null values and zero
    copies. Null keys are treated like any other key.
    """
    columns = list(map(named, old_df.columns))
    combined_df = old_df.select(*columns, lit(False).alias("_is_new")).union(
        new_df.select(*columns, lit(True))
    )
    counts = count_if(~col("_is_new")).alias("_before"), count_if("_is_new").alias(
        "copies"
    )
    counts_df = _with_key_struct(stage(combined_df.groupBy(*columns).agg(*counts)), key)
    op = (
        when(F.max("_before") == 0, changes.INSERT)
        .when(F.max("copies") == 0, changes.DELETE)
        .when(bool_or(col("_before") != col("copies")), changes.UPDATE)
    )
    changed_keys = stage(
        counts_df.groupBy("_key").agg(op.alias("op")).dropna(subset="op")
    )
    upserts = skew_join(counts_df.filter(col("copies") > 0), changed_keys, ["_key"])
    deletes = changed_keys.filter(changes.is_delete()).select(
        "op", "_key.*", lit(0).alias("copies")
    )
    return upserts.select("op", *columns, "copies").unionByName(
        deletes, allowMissingColumns=True
    )


def apply_differences(
    old_df: DataFrame, diff_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Rebuild the new table from a diff, expanding heavily duplicated rows across many tasks."""
    columns = list(map(named, old_df.columns))
    changed_keys = _with_key_struct(diff_df, key).select("_key")
    unchanged_df = skew_join(
        _with_key_struct(old_df, key), changed_keys, ["_key"], "anti"
    )
    remaining = explode(sequence("copies", lit(1), lit(-_COPIES_PER_CHUNK)))
    chunks_df = diff_df.filter(col("copies") > 0).withColumn("copies", remaining)
    chunk = array_repeat(lit(0), least("copies", lit(_COPIES_PER_CHUNK)).cast("int"))
    expanded_df = chunks_df.repartition(*columns, "copies").withColumn(
        "copies", explode(chunk)
    )
    return unchanged_df.select(*columns).union(expanded_df.select(*columns))
