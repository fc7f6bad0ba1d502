"""Predefined jobs that read the `documents` and `pages` tables from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
)

from opslake.llm import (
    byte_bpe,
    divergence,
    fingerprints,
    html_extraction,
    jaccard_join,
    language_id,
    packing,
    quality,
    repeats,
    token_counts,
    url_filter,
    warc,
)
from opslake.llm.alignment_summary import summarize_alignment
from opslake.llm.corpus import read_documents, read_pages, tokenizer_file
from opslake.llm.token_alignment import TokenizerPair
from opslake.sources.workspace import resolve_work_folder

UNIGRAM_VOCABULARY = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def main_texts(spark: SparkSession, data_dir: str, labelled: str) -> DataFrame:
    """Extract each page's main text with a model trained on Parquet `html` and `main_text` pairs."""
    model = html_extraction.train_extractor(spark.read.parquet(labelled))
    return html_extraction.with_main_text(read_pages(spark, data_dir), model).drop(
        "html"
    )


def filtered_urls(
    spark: SparkSession,
    data_dir: str,
    blocklist: str,
    rules: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Classify each page's URL using [verdict, host, path] rules and text files of blocked URLs."""
    blocked_urls = url_filter.build_blocklist(spark.read.text(blocklist), url="value")
    site_rules = [url_filter.SiteRule(*rule) for rule in rules]
    return url_filter.classify_urls(
        read_pages(spark, data_dir).drop("html"), blocked_urls, site_rules
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, size: int = fingerprints.SIGNATURE_SIZE
) -> DataFrame:
    """Compute a compact fingerprint of each document for comparison with later versions."""
    fingerprinted = fingerprints.with_fingerprints(
        read_documents(spark, data_dir), size=size
    )
    return fingerprinted.select("doc_id", "fingerprint")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str = UNIGRAM_VOCABULARY
) -> DataFrame:
    """Count each document's tokens using a unigram vocabulary, to budget a training run."""
    with_counts = token_counts.with_token_counts(
        read_documents(spark, data_dir), tokenizer_file(vocabulary)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return with_counts.select("doc_id", "n_tokens", n_bytes.alias("n_bytes"))


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    width: int = jaccard_join.SHINGLE_WORDS,
    percent: int = jaccard_join.SIMILARITY_PERCENT,
    count_links: bool = False,
) -> DataFrame:
    """Group documents that are exact or near duplicates of each other."""
    return jaccard_join.find_near_duplicate_groups(
        read_documents(spark, data_dir),
        width=width,
        percent=percent,
        count_links=count_links,
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PACKING_TOKENIZER,
    capacity: int = packing.CAPACITY,
) -> DataFrame:
    """Build a packing plan that minimizes the training sequence count, with a checksum per chunk."""
    documents = read_documents(spark, data_dir)
    return packing.build_packing_plan(
        documents, tokenizer_file(tokenizer).decode(), capacity
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PACKING_TOKENIZER,
    capacity: int = packing.CAPACITY,
) -> DataFrame:
    """Pack all documents into training sequences and return each sequence's token ids."""
    documents = read_documents(spark, data_dir)
    return packing.build_training_sequences(
        documents, tokenizer_file(tokenizer).decode(), capacity
    )


def document_languages(
    spark: SparkSession, data_dir: str, folds: int = 4, held_out_fold: int = 2
) -> DataFrame:
    """Predict every document's language, holding one fold out of training to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % folds
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", fold == held_out_fold
    )
    model = language_id.train_language_model(documents.filter(~col("held_out")))
    predictions = language_id.with_language(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(
    spark: SparkSession, data_dir: str, level: float = quality.CONFIDENCE_LEVEL
) -> DataFrame:
    """Compute quality metrics and reject documents that are short, repetitive or outliers."""
    return quality.evaluate_quality(read_documents(spark, data_dir), level=level)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks: str = BYTE_RANKS
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests for auditing both steps."""
    model = byte_bpe.serialise_model(byte_bpe.parse_rank_file(tokenizer_file(ranks)))
    return byte_bpe.with_round_trip(read_documents(spark, data_dir), model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    revisit_from_bytes: int = 0,
    work_dir: str | None = None,
) -> DataFrame:
    """Write all pages to dictionary-compressed WARC files and read them back as a record index."""
    archive_dir = f"{resolve_work_folder(spark, work_dir)}/archives"
    warc.write_archives(
        read_pages(spark, data_dir), archive_dir, revisit_from_bytes=revisit_from_bytes
    )
    return warc.read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def source_divergence(
    spark: SparkSession,
    data_dir: str,
    min_documents: int = divergence.MIN_DOCUMENTS,
    top_terms: int = divergence.TOP_TERMS,
) -> DataFrame:
    """Report each source's vocabulary divergence from the others and its overrepresented terms."""
    return divergence.compute_source_divergence(
        read_documents(spark, data_dir), min_documents, top_terms
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizers: Sequence[str] = ALIGNED_TOKENIZERS
) -> DataFrame:
    """Align two tokenizations of each document and summarize the corpus frequency of its links."""
    documents = read_documents(spark, data_dir)
    tokenizer_pair = TokenizerPair(spark, *map(tokenizer_file, tokenizers))
    aligned = tokenizer_pair.with_alignment(
        documents, tokenizer_pair.link_counts(documents)
    )
    summaries = aligned.select(
        "doc_id", summarize_alignment("alignment").alias("summary")
    )
    return summaries.select("doc_id", "summary.*")


def removed_repeats(
    spark: SparkSession, data_dir: str, length: int = repeats.REPEAT_BYTES
) -> DataFrame:
    """Remove long duplicate substrings and summarize each document's removed and retained text."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return repeats.remove_repeats(read_documents(spark, data_dir), length).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
