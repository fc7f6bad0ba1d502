"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's output. Its result is
materialized to shared storage as Parquet, so losing an executor requires recomputing at most part
of one stage. The filtering stages preserve the input schema, including any extra columns.
No stage truncates text, and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, octet_length, struct, xxhash64

from opslake.llm import jaccard_join, language_id, packing, quality
from opslake.llm.batches import slice_sized_batches
from opslake.llm.bloom import bloom_anti_join
from opslake.llm.corpus import read_documents, tokenizer_file
from opslake.llm.jobs import PACKING_TOKENIZER
from opslake.operators.constraints import find_invalid_keys
from opslake.operators.joins import skew_join
from opslake.sources.workspace import scratch_space, stage

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or a top language score below `MIN_LANGUAGE_SCORE`.

    The model is trained on the documents' own labels. If none is labeled, all rows are kept;
    otherwise null and empty texts are dropped. A document with two languages tied at 0.5 is kept,
    and duplicate rows are kept or dropped together.
    """
    with slice_sized_batches(spark):
        model = language_id.train_language_model(docs)
        if not model.languages:
            return docs
        is_known = (
            language_id.predict_language(docs, model)["score"] >= MIN_LANGUAGE_SCORE
        )
        return stage(docs.filter(is_known))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlier documents, including those with null or empty text.

    Each row is evaluated on its text, language and source, regardless of its id. A null language or
    source is treated as a regular value, and duplicate rows are kept or dropped together.
    """
    content_hash = xxhash64(docs["text"], docs["lang"], docs["source"])
    row_key = struct(docs["doc_id"], content_hash.alias("content"))
    rejected_df = quality.evaluate_quality(
        docs, identity=[row_key.alias("row")]
    ).filter(~col("kept"))
    return bloom_anti_join(docs, row_key, rejected_df.select("row"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Among rows with the same id, the longest text is kept, with ties broken by the highest hash.
    Rows with a null id, null text or no words cannot be matched as near duplicates and are kept.
    """
    groups_df = jaccard_join.find_near_duplicate_groups(docs, count_links=False)
    near_duplicate_ids = groups_df.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    non_unique_ids = find_invalid_keys(
        docs.select("doc_id").dropna(), ["doc_id"]
    ).select("doc_id")
    non_unique_ids = stage(non_unique_ids.join(near_duplicate_ids, "doc_id", "anti"))
    unique_df = bloom_anti_join(
        docs, col("doc_id").cast("bigint"), near_duplicate_ids.union(non_unique_ids)
    )
    if non_unique_ids.isEmpty():
        return unique_df
    longest_row = max_by(struct("*"), struct(octet_length("text"), xxhash64("text")))
    conflicts_df = skew_join(docs, non_unique_ids, ["doc_id"], "semi")
    return unique_df.unionByName(
        conflicts_df.groupBy("doc_id").agg(longest_row.alias("row")).select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence.

    A null or empty text yields only the end token, duplicate rows are each packed, and chunks of
    equal length are ordered by a hash. See `chunk_documents`.
    """
    return packing.build_packing_plan(docs, tokenizer_file(PACKING_TOKENIZER).decode())


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack_sequences),
]


def _materialize_result(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Materialize and return the last stage's result, then delete the intermediate data."""
    if not stages:
        return read_documents(spark, sf_dir)
    *upstream_stages, (_, stage_fn) = stages
    with scratch_space(spark) as materialize:
        return materialize(
            stage_fn(spark, _materialize_result(spark, sf_dir, upstream_stages), sf_dir)
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory.

    Shared storage holds at most two copies of the corpus at a time; only the final result remains.
    """
    return _materialize_result(spark, sf_dir, STAGES)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `run`, but return each sequence with its token ids instead of the packing plan."""

    def build_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        return packing.build_training_sequences(
            docs, tokenizer_file(PACKING_TOKENIZER).decode()
        )

    return _materialize_result(
        spark, sf_dir, [*STAGES[:-1], ("sequences", build_sequences)]
    )
