"""Lempel-Ziv fingerprints for estimating text similarity from compression dictionary overlap.

Each text is parsed left to right into the shortest previously unseen phrases. Its fingerprint is a
bottom-k sketch (the smallest hashes) of that phrase set, used to estimate the Jaccard similarity of
two sets (Raff and Nicholas, "An Alternative to NCD for Large Sequences", 2017).
"""

from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    least,
    lit,
    lower,
    lpad,
    sort_array,
    struct,
    transform,
    when,
)

from opslake.functions import ColumnOrName
from opslake.llm import batches

SIGNATURE_SIZE = 128


def extract_phrases(text: str) -> set[str]:
    """Build the text's Lempel-Ziv dictionary, ignoring a trailing phrase that was already seen."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def signature(text: str, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """Return the `size` smallest distinct 32-bit phrase hashes in ascending order."""
    phrase_hashes = map(xxhash.xxh32_intdigest, map(str.encode, extract_phrases(text)))
    sorted_hashes = np.sort(np.fromiter(phrase_hashes, np.uint32).view(np.int32))
    return sorted_hashes[batches.is_run_start(sorted_hashes)][:size].copy()


def with_fingerprints(
    df: DataFrame,
    text_cols: Mapping[str, str] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add fingerprints as integer arrays. `text_cols` maps output columns to input text columns.

    By default, `fingerprint` is computed from `text`. Identical texts get identical fingerprints,
    and null or empty text gets an empty array. Text repeated in adjacent rows is parsed only once.
    No shuffle is needed, duplicates are preserved, and empty input produces empty output. Existing
    columns are unchanged unless an output column has the same name.
    """
    text_cols = dict(text_cols or {"fingerprint": "text"})
    output_cols = list(text_cols)

    def compute_signatures(struct_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_signature = lru_cache(2 * len(output_cols))(signature)
        for batch in struct_batches:
            row_signatures = [
                [cached_signature(row[name].as_py(), size) for name in output_cols]
                for row in batch
            ]
            columns = [
                pa.array(column, pa.list_(pa.int32()))
                for column in zip(*row_signatures)
            ]
            yield pa.StructArray.from_arrays(columns, output_cols)

    input_struct = struct(
        *(batches.sanitize_text(text).alias(name) for name, text in text_cols.items())
    )
    signatures = arrow_udf(
        compute_signatures, ", ".join(f"`{name}` array<int>" for name in output_cols)
    )(input_struct)
    return df.withColumns({name: signatures[name] for name in output_cols})


def estimate_jaccard_similarity(
    left: ColumnOrName, right: ColumnOrName, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets. Two empty sets score 1.

    The smallest hashes of the union form a random sample of it, and each fingerprint determines
    which sampled hashes belong to its set. The standard error is at most 0.5 / sqrt(size).
    """
    sample = F.slice(sort_array(array_union(left, right)), 1, size)
    intersection = array_intersect(sample, array_intersect(left, right))
    sample_size = least(F.size(array_union(left, right)), lit(size))
    return when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
        F.size(intersection) / sample_size
    )


def fingerprint_to_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a hex string with eight digits per hash."""

    def hash_to_hex(value: Column) -> Column:
        return lpad(F.hex(value.cast("bigint") + 2**31), 8, "0")

    return lower(array_join(transform(fingerprint, hash_to_hex), ""))
