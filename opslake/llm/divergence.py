"""Measure vocabulary divergence between sources in the same language.

The metric is the chi-square divergence of add-one smoothed term frequencies. Frequencies are
fixed-point integers (parts per billion), so results are exact and reproducible on any cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    struct,
    transform,
)

from opslake.functions import named
from opslake.functions.numbers import null_to_zero, integer_divide
from opslake.llm import batches
from opslake.llm.term_counts import VOCABULARY_BYTES, term_counts
from opslake.llm.vector_sums import BLOCK_SIZE, merge_partial_sums
from opslake.operators.joins import skew_join
from opslake.operators.ordered import top_per_group
from opslake.sources.workspace import scratch_space, stage

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
GROUP = ("lang", "source")
# Sources per salt bucket, used to spread each term block's source pairs across tasks.
_SOURCES_PER_LANE = 32
_VALUES_SCHEMA = "lang string, source string, item string, value bigint"


def _smoothed_frequency(count: Column, total: Column) -> Column:
    """Return the smoothed frequency (at least 1). `total` must include the add-one pseudocounts."""
    return 1 + integer_divide((count + 1).cast("decimal(19,0)") * SCALE, total)


def _divergence(p: str, q: str) -> Column:
    return expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _compute_group_stats(
    documents: DataFrame, vectors: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute language vocabulary size `terms`, `total` and zero-count frequency `p0` per group."""
    zero_counts = documents.select(*GROUP, lit(0).alias("count"))
    counts = zero_counts.union(vectors.select(*GROUP, explode("counts")))
    vocabulary_sizes = vocabulary.groupBy("lang").agg(
        F.sum(size("terms")).alias("terms")
    )
    group_totals = skew_join(
        counts.groupBy(*GROUP).sum("count"), vocabulary_sizes, ["lang"], "left"
    )
    total = col("sum(count)") + col("terms")
    return group_totals.select(
        *GROUP,
        "terms",
        total.alias("total"),
        _smoothed_frequency(lit(0), total).alias("p0"),
    )


def _normalize_vectors(vectors: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Convert count vectors to smoothed frequencies `p` and attach each group's `p0`."""
    join_key = struct(*GROUP).alias("group")
    joined = skew_join(
        vectors.select("*", join_key),
        group_stats.select(join_key, "total", "p0"),
        ["group"],
    )
    frequencies = transform(
        "counts", lambda count: _smoothed_frequency(count, col("total"))
    )
    return joined.select(*GROUP, "block", "indices", frequencies.alias("p"), "p0")


def _compute_overlap_corrections(
    row_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the divergence correction for each vector pair's shared terms, in both directions."""

    def compute_correction(p: np.ndarray, p0: int, q: np.ndarray, q0: int) -> int:
        actual = (p - q) ** 2 // q
        baseline = (p0 - q0) ** 2 // q0
        return (actual - (p - q0) ** 2 // q0 - (p0 - q) ** 2 // q + baseline).sum()

    def compute_pair_corrections(pair: pa.StructScalar) -> tuple[int, int]:
        dense_q = np.zeros(BLOCK_SIZE, np.int64)
        dense_q[pair["places"].values.to_numpy()] = pair["q"].values.to_numpy()
        q = dense_q.take(pair["indices"].values.to_numpy())
        shared_indices = np.flatnonzero(q)
        left = pair["p"].values.to_numpy().take(shared_indices), pair["p0"].as_py()
        right = q.take(shared_indices), pair["q0"].as_py()
        return compute_correction(*left, *right), compute_correction(*right, *left)

    for batch in row_batches:
        forward, reverse = zip(*map(compute_pair_corrections, batch.to_struct_array()))
        for pair_cols, values in (
            (["source", "item"], forward),
            (["item", "source"], reverse),
        ):
            columns = [*batch.select(["lang", *pair_cols]).columns, pa.array(values)]
            yield pa.record_batch(columns, [*GROUP, "item", "value"])


def _compute_pair_divergences(
    frequencies: DataFrame, group_stats: DataFrame
) -> DataFrame:
    """Compute each source's divergence from every other source (`item`) in the same language.

    Covers the full vocabulary without materialising absent terms. Each pair starts from a baseline
    where all terms are absent, then is corrected for each side's terms and for their shared terms.
    """
    exploded = frequencies.withColumn("p", explode("p"))
    histogram = stage(
        exploded.groupBy(*GROUP, "p", "p0").agg(F.count("*").alias("terms"))
    )
    absent_frequencies = group_stats.select(*GROUP, "p0")
    num_terms = col("terms")
    baseline = _divergence("p0", "q0")

    def rename_as_item(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            dict(source="item", indices="places", p="q", p0="q0")
        )

    def compute_contributions(
        left_df: DataFrame, right_df: DataFrame, per_term_value: Column
    ) -> DataFrame:
        pairs = skew_join(left_df, right_df, ["lang"]).filter(
            col("source") != col("item")
        )
        return pairs.select(
            *GROUP, "item", null_to_zero(num_terms * per_term_value).alias("value")
        )

    max_sources = (
        group_stats.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    )
    num_salts = max_sources // _SOURCES_PER_LANE + 1
    salted = frequencies.withColumn("lane", pmod(F.hash("source"), num_salts))
    replicated = rename_as_item(frequencies).withColumn(
        "lane", explode(lit(list(range(num_salts))))
    )
    block_pairs = skew_join(salted, replicated, ["lang", "block", "lane"]).filter(
        "source < item"
    )
    contributions = (
        compute_contributions(group_stats, rename_as_item(absent_frequencies), baseline)
        .union(
            compute_contributions(
                histogram,
                rename_as_item(absent_frequencies),
                _divergence("p", "q0") - baseline,
            )
        )
        .union(
            compute_contributions(
                rename_as_item(histogram),
                absent_frequencies,
                _divergence("p0", "q") - baseline,
            )
        )
        .union(block_pairs.mapInArrow(_compute_overlap_corrections, _VALUES_SCHEMA))
    )
    return contributions.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def _compute_term_divergences(
    frequencies: DataFrame, lang_frequencies: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute the divergence of each term overrepresented in a group relative to its language."""
    # Language-level vectors are dense, so a term index is also a position in the frequency array.
    lang_frequencies = lang_frequencies.select("block", col("p").alias("usual")).join(
        vocabulary.drop("lang"), "block"
    )
    entries = skew_join(frequencies, lang_frequencies, ["block"]).select(
        *GROUP, "terms", "usual", inline(arrays_zip("indices", "p"))
    )
    term_frequencies = entries.selectExpr(
        *GROUP, "terms[indices] AS item", "p", "usual[indices] AS q"
    )
    return term_frequencies.filter("p > q").select(
        *GROUP, "item", _divergence("p", "q").alias("value")
    )


def compute_source_divergence(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    vocabulary_bytes: int = VOCABULARY_BYTES,
) -> DataFrame:
    """Return two rankings of `item` and `value` per `lang` and `source`, identified by `part`.

    `pair` rows give the divergence from every other source in the language. `term` rows give the
    source's `top_terms` most overrepresented terms relative to the whole language. Only terms in
    at least `min_documents` of the language's documents are counted; see `term_counts`. Ranks start
    at 1 and are ordered by descending value, with ties broken by item in UTF-8 order.

    Null texts, languages and sources are treated as empty strings. A source with no terms still
    gets `pair` rows, with value 0 if its language also has no terms. Texts are not truncated,
    rows are not deduplicated, empty input produces empty output, and other columns are ignored.
    Each language triggers a few Spark jobs, so `lang` should be a low-cardinality column.
    """
    input_cols = {"lang": lang, "source": source, "text": text}
    documents = documents.select(
        [
            batches.sanitize_text(named(input_cols[alias])).alias(alias)
            for alias in input_cols
        ]
    )
    order_by = [desc("value"), "item"]
    with scratch_space(documents.sparkSession) as stage_result:
        source_counts, vocabulary = term_counts(
            documents, min_documents, vocabulary_bytes
        )
        # Language-level totals are represented as a group with a null source.
        lang_counts = merge_partial_sums(
            source_counts.withColumn("source", lit(""))
        ).drop("source")
        vectors = source_counts.unionByName(lang_counts, allowMissingColumns=True)
        vectors = skew_join(vectors, vocabulary.drop("terms"), ["block"])
        group_stats = stage(_compute_group_stats(documents, vectors, vocabulary))
        frequencies = stage(_normalize_vectors(vectors, group_stats))
        is_source = isnotnull("source")
        term_divergences = _compute_term_divergences(
            frequencies.filter(is_source), frequencies.filter(~is_source), vocabulary
        )
        pair_divergences = _compute_pair_divergences(
            frequencies.filter(is_source), group_stats.filter(is_source)
        )
        rank = row_number().over(Window.partitionBy(*GROUP).orderBy(*order_by))
        rankings = {
            "pair": pair_divergences.withColumn("rank", rank),
            "term": top_per_group(term_divergences, GROUP, order_by, top_terms, "rank"),
        }
        pairs, terms = (
            ranked.select(*GROUP, lit(part).alias("part"), "item", "value", "rank")
            for part, ranked in rankings.items()
        )
        return stage_result(pairs.union(terms))
