"""Exact term counts per language and source, computed by summing sparse document vectors.

Documents are vectorized by one `CountVectorizer` per language, with no vocabulary size limit. A
fitted vocabulary is collected to the driver and broadcast, so its size is estimated first. A
language with too many terms is partitioned by term hash and the partitions are fitted sequentially,
which does not affect the counts.

Fitting only checks whether a term meets the minimum document frequency. Each batch is therefore
first reduced to placeholder documents, where the k-th lists the terms found in at least k of the
batch's documents. Merging the placeholders across batches also identifies the many terms that occur
in only one document.
"""

import math
import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    explode_outer,
    lit,
    octet_length,
    rtrim,
    split,
    unwrap_udt,
    when,
)

from opslake.llm import batches
from opslake.llm.vector_sums import (
    BLOCK_SIZE,
    VECTOR_SCHEMA,
    compute_partial_sums,
    merge_partial_sums,
)
from opslake.sources import files
from opslake.sources.workspace import shared_folder, stage

VOCABULARY_BYTES = 256 * 1024 * 1024
VOCABULARY_SCHEMA = "lang string, block bigint, terms array<string>"
_PREPARED_SCHEMA = (
    "source string, bucket bigint, terms string, part bigint, is_stand_in int"
)
_MAX_VOCABULARY_SIZE = 2**31 - 1
_BLOCKS_PER_PARTITION = 2**31 // BLOCK_SIZE
# JVM memory overhead per vocabulary entry, excluding its characters.
_ENTRY_BYTES = 100
_BUCKETS, _BUCKETS_PER_SAMPLED = 256, 16
_SLICE_BYTES = 1024 * 1024
_TERMS_PER_PLACEHOLDER = 1024
_SPACE = ord(" ")
# Lowercases ASCII letters, preserves non-ASCII bytes and maps separators to a space.
_CASE_FOLD_TABLE = bytes(
    (
        byte
        if byte > 0x7F
        else byte | 0x20 if chr(byte) in string.ascii_letters else _SPACE
    )
    for byte in range(256)
)
_BYTE_HASHES = np.random.default_rng(0).integers(2**32, size=256, dtype=np.uint32)


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize `texts`, returning the space-terminated terms and each term's document index."""
    data, text_offsets = batches.flatten_bytes(
        pc.binary_join_element_wise(texts, "", " ")
    )
    normalized = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    keep_mask = normalized != _SPACE
    term_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
    keep_mask[term_ends] = True
    packed = normalized[keep_mask]
    term_offsets = np.concatenate(([0], np.flatnonzero(packed == _SPACE) + 1))
    doc_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(term_ends, text_offsets))
    )
    return batches.to_binary_array(packed, term_offsets), doc_ids


def _concat_terms_by_key(
    terms: pa.Array, keys: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct keys and one string of concatenated terms per key."""
    if np.any(keys[:-1] > keys[1:]):
        order = np.argsort(keys)
        terms, keys = terms.take(order), keys[order]
    (data, offsets), group_starts = batches.flatten_bytes(terms), np.flatnonzero(
        batches.is_run_start(keys)
    )
    texts = batches.to_binary_array(data, np.append(offsets[group_starts], len(data)))
    return keys[group_starts], texts.view(pa.string())


def _assign_term_buckets(unique_terms: pa.Array, partitions: range) -> np.ndarray:
    """Hash each term to a global bucket id, `partition * _BUCKETS + bucket`."""
    data, offsets = batches.flatten_bytes(unique_terms)
    hashes = np.add.reduceat(_BYTE_HASHES[data], offsets[:-1], dtype=np.uint32).astype(
        np.int64
    )
    return (hashes * (len(partitions) * _BUCKETS) >> 32) + partitions.start * _BUCKETS


def _merge_term_counts(partial_counts: list[pa.Table]) -> pa.Table:
    """Merge partial counts by summing the document frequency (`holders`) of each `term`."""
    by_term = pa.concat_tables(partial_counts).group_by("term", use_threads=False)
    return by_term.aggregate([("holders", "sum")]).rename_columns(
        {"holders_sum": "holders"}
    )


def _prepare_documents(
    batch: pa.RecordBatch, partitions: range, min_documents: int
) -> Iterator[dict]:
    """Yield `_PREPARED_SCHEMA` columns for documents of one language and for their placeholders."""
    partial_counts = []
    for chunk in batches.iter_slices(batch["text"], _SLICE_BYTES):
        terms, doc_ids = _terms(batch["text"][chunk])
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        partition_ids = _assign_term_buckets(encoded.dictionary, partitions) // _BUCKETS
        keys, texts = _concat_terms_by_key(
            terms, (partition_ids << 32).take(term_ids) | doc_ids
        )
        source = batch["source"][chunk].take(keys & 0xFFFFFFFF)
        zeros = np.zeros_like(keys)
        yield dict(
            source=source, bucket=zeros, terms=texts, part=keys >> 32, is_stand_in=zeros
        )
        doc_term_pairs = np.sort(doc_ids << 32 | term_ids)
        doc_freqs = np.bincount(
            doc_term_pairs[batches.is_run_start(doc_term_pairs)] & 0xFFFFFFFF
        )
        partial_counts.append(
            pa.table({"term": encoded.dictionary, "holders": doc_freqs})
        )
    totals = _merge_term_counts(partial_counts)
    unique_terms = totals["term"].combine_chunks()
    doc_freqs = totals["holders"].to_numpy()
    term_buckets = _assign_term_buckets(unique_terms, partitions)
    for threshold in range(min(min_documents, doc_freqs.max(initial=0))):
        global_buckets, texts = _concat_terms_by_key(
            unique_terms.filter(doc_freqs > threshold),
            term_buckets[doc_freqs > threshold],
        )
        partition_ids, bucket_ids = np.divmod(global_buckets, _BUCKETS)
        source = pa.nulls(len(global_buckets), pa.string())
        ones = np.ones_like(global_buckets)
        yield dict(
            source=source,
            bucket=bucket_ids,
            terms=texts,
            part=partition_ids,
            is_stand_in=ones,
        )


def _materialize_terms(
    documents: DataFrame, partitions: Mapping[str, range], min_documents: int, path: str
) -> DataFrame:
    schema = batches.parse_arrow_schema(_PREPARED_SCHEMA)

    def prepare(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for lang in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                for columns in _prepare_documents(
                    lang_batch, partitions[lang.as_py()], min_documents
                ):
                    yield pa.record_batch(columns, schema=schema)

    documents.mapInArrow(prepare, _PREPARED_SCHEMA).write.partitionBy(
        "part", "is_stand_in"
    ).parquet(path)
    return documents.sparkSession.read.schema(_PREPARED_SCHEMA).parquet(path)


def _split_terms() -> Column:
    return split(rtrim("terms"), " ").alias("terms")


def _merged(placeholders: DataFrame, min_documents: int) -> DataFrame:
    """Merge all placeholders, dropping single-document terms unless `min_documents` is 1.

    Each task holds only the distinct terms of its buckets, so memory use is bounded by the size of
    a vocabulary partition.
    """

    def merge(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in record_batches:
            for chunk in batches.iter_slices(batch["terms"], _SLICE_BYTES):
                terms, _ = _terms(batch["terms"][chunk])
                partial_counts.append(
                    pa.table(terms.value_counts().flatten(), ["term", "holders"])
                )
                if sum(map(len, partial_counts)) > 4 * len(partial_counts[0]):
                    partial_counts = [_merge_term_counts(partial_counts)]
        if not partial_counts:
            return
        totals = _merge_term_counts(partial_counts).filter(
            pc.field("holders") >= min(min_documents, 2)
        )
        unique_terms = totals["term"].combine_chunks()
        doc_freqs = totals["holders"].to_numpy()
        for threshold in range(min(min_documents, doc_freqs.max(initial=0))):
            frequent_terms = unique_terms.filter(doc_freqs > threshold)
            _, texts = _concat_terms_by_key(
                frequent_terms, np.arange(len(frequent_terms)) // _TERMS_PER_PLACEHOLDER
            )
            yield pa.record_batch({"terms": texts})

    return (
        placeholders.repartition("bucket")
        .select("terms")
        .mapInArrow(merge, "terms string")
    )


def _compute_partition_splits(
    prepared: DataFrame, vocabulary_bytes: int
) -> dict[int, int]:
    """Estimate the splits per partition to fit all terms, even rare ones, in `vocabulary_bytes`."""
    sampled = when(col("bucket") % _BUCKETS_PER_SAMPLED == 0, _split_terms())
    terms = prepared.filter("is_stand_in = 1").select(
        "part", explode_outer(sampled).alias("term")
    )
    sample_bytes = approx_count_distinct("term", 0.1) * (
        _ENTRY_BYTES + 2 * avg(octet_length("term"))
    )
    sizes = terms.groupBy("part").agg(sample_bytes * _BUCKETS_PER_SAMPLED).collect()
    return {
        partition: math.ceil((size or 1) / vocabulary_bytes)
        for partition, size in sizes
    }


def _vectorize_documents(
    prepared: DataFrame, min_documents: int
) -> tuple[DataFrame, pa.Array]:
    """Return each document's `source` and sparse count vector, along with the fitted vocabulary."""
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="vector",
        minDF=float(min_documents),
        vocabSize=_MAX_VOCABULARY_SIZE,
    )
    placeholders = _merged(prepared.filter("is_stand_in = 1"), min_documents)
    model = vectorizer.fit(placeholders.select(_split_terms()))
    documents = prepared.filter("is_stand_in = 0").select("source", _split_terms())
    vector = unwrap_udt("vector")
    vectors = model.transform(documents).select(
        "source", vector["indices"].alias("indices"), vector["values"].alias("counts")
    )
    return vectors, pa.array(model.vocabulary, pa.string())


def term_counts(
    documents: DataFrame, min_documents: int, vocabulary_bytes: int = VOCABULARY_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Count the terms that occur in at least `min_documents` documents of their language.

    `documents` must have non-null `lang`, `source` and `text`. Terms are runs of lowercased ASCII
    letters and non-ASCII characters. Returns the count vectors of all sources (`VECTOR_SCHEMA`) and
    the vocabulary of their blocks (`VOCABULARY_SCHEMA`). Each block belongs to one language.
    `vocabulary_bytes` does not affect the counts.
    """
    if min_documents < 1:
        raise ValueError(f"min_documents must be at least 1, not {min_documents}")
    spark, documents = documents.sparkSession, documents.select(
        "lang", "source", "text"
    )
    languages = sorted(
        lang for (lang,) in documents.select("lang").distinct().collect()
    )
    folder = files.OwnedFolder(spark, shared_folder(spark), "terms")

    def materialize_partitions(
        partition_counts: list[int],
    ) -> tuple[DataFrame, dict[str, range]]:
        offsets = batches.sizes_to_offsets(partition_counts).tolist()
        partitions = dict(zip(languages, map(range, offsets, offsets[1:])))
        return (
            _materialize_terms(
                documents,
                partitions,
                min_documents,
                f"{folder.path}/{sum(partition_counts)}",
            ),
            partitions,
        )

    try:
        prepared, partitions = materialize_partitions([1] * len(languages))
        splits = _compute_partition_splits(prepared, vocabulary_bytes)
        if max(splits.values(), default=1) > 1:
            prepared, partitions = materialize_partitions(
                [splits.get(i, 1) for i in range(len(languages))]
            )
        output_paths = []
        for lang, partition in (
            (languages[i], p) for i in splits for p in partitions[languages[i]]
        ):
            vectors, terms = _vectorize_documents(
                prepared.filter(col("part") == partition), min_documents
            )
            first_block, path = (
                partition * _BLOCKS_PER_PARTITION,
                f"{folder.path}/part-{partition}",
            )
            compute_partial_sums(
                vectors.withColumn("block", lit(first_block))
            ).write.parquet(f"{path}/sums")
            spark.createDataFrame(
                _build_vocabulary_blocks(lang, first_block, terms)
            ).write.parquet(f"{path}/terms")
            output_paths.append(path)
        sums, vocabulary = (
            spark.read.schema(schema).parquet(
                *(f"{path}/{name}" for path in output_paths)
            )
            for name, schema in (("sums", VECTOR_SCHEMA), ("terms", VOCABULARY_SCHEMA))
        )
        return stage(merge_partial_sums(sums)), stage(vocabulary)
    finally:
        folder.remove()


def _build_vocabulary_blocks(lang: str, first_block: int, terms: pa.Array) -> pa.Table:
    blocks = batches.to_list_array(
        terms, np.array([*range(0, len(terms), BLOCK_SIZE), len(terms)])
    )
    block_ids = first_block + np.arange(len(blocks))
    return pa.table(
        {"lang": pa.repeat(lang, len(blocks)), "block": block_ids, "terms": blocks}
    )
