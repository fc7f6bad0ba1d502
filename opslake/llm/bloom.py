"""A blocked Bloom filter of bounded size, built and probed with built-in functions only.

A block is one cache line of eight 64-bit words. A key hashes to a block and sets one bit per word,
so a probe is a single lookup (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters").
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, struct, xxhash64

from opslake.functions import all_true, is_true, quote_identifier
from opslake.operators.joins import skew_join
from opslake.sources.workspace import Stager, stage

BITS_PER_KEY = 12
MAX_FILTER_BYTES = 64 * 1024 * 1024
BLOCK_BYTES = 64
_WORDS = [f"_word_{i}" for i in range(8)]


def _block_index(key: str, block_count: int) -> Column:
    return pmod(xxhash64(key), block_count).alias("_block")


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's bitmask for each word in its block, using six bits of a second hash each."""
    return {
        word: expr(
            f"shiftleft(1L, int(shiftright(xxhash64({quote_identifier(key)}, 1), {6 * i}) & 63))"
        )
        for i, word in enumerate(_WORDS)
    }


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the column `key`, storing only blocks with at least one bit set."""

    key: str
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls,
        staged_df: DataFrame,
        key: str,
        max_bytes: int = MAX_FILTER_BYTES,
        store: Stager = stage,
    ) -> "BloomFilter":
        """Build a filter capped at `max_bytes`; hitting the cap raises the false positive rate."""
        target_bytes = math.ceil(staged_df.count() * BITS_PER_KEY / 8)
        block_count = max(1, min(target_bytes, max_bytes) // BLOCK_BYTES)
        word_aggs = (bit_or(mask).alias(word) for word, mask in _bit_masks(key).items())
        return cls(
            key,
            store(staged_df.groupBy(_block_index(key, block_count)).agg(*word_aggs)),
            block_count,
        )

    def with_possible_hit(self, df: DataFrame) -> DataFrame:
        """Add a `possible_hit` column, always true for keys in the filter, without shuffling `df`."""
        indexed_df = df.select("*", _block_index(self.key, self.block_count))
        probed_df = indexed_df.join(broadcast(self.blocks), "_block", "left")
        bit_checks = (
            col(word).bitwiseAND(mask) != 0
            for word, mask in _bit_masks(self.key).items()
        )
        is_hit = col(self.key).isNotNull() & is_true(all_true(bit_checks))
        return probed_df.select(*df.columns, is_hit.alias("possible_hit"))


def bloom_anti_join(
    df: DataFrame, join_key: Column, excluded_df: DataFrame
) -> DataFrame:
    """Anti join a materialized `df` with the single-column `excluded_df`, keeping null keys.

    Unlike a plain anti join, this shuffles only the rows the Bloom filter flags as possible hits.
    """
    excluded_df = stage(excluded_df.toDF("key").distinct())
    keyed_df = df.select(struct("*").alias("row"), join_key.alias("key"))
    probed_df = BloomFilter.of(excluded_df, "key").with_possible_hit(keyed_df)
    false_positives_df = skew_join(
        probed_df.filter("possible_hit"), excluded_df, ["key"], "anti"
    )
    return (
        probed_df.filter("NOT possible_hit")
        .unionByName(false_positives_df)
        .select("row.*")
    )
