"""Reject documents whose statistics are far from those of their language and source.

Two fixed rules come first: too few words, and too many of them in repeated passages. The others are
judged by their robust Mahalanobis distance, so that no threshold has to be tuned for each language
and source. Everything here is a built-in function.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    product,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    to_json,
    transform,
    trim,
    when,
)

from opslake.functions import ColumnOrName, is_true, let
from opslake.llm.robust_covariance import (
    blend_estimates,
    chi_square_quantile,
    fit_robust_estimates,
    squared_mahalanobis_distance,
)
from opslake.operators.joins import skew_join
from opslake.operators.nested import with_column_evaluated_once
from opslake.sources.workspace import scratch_space, stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
# Of normally distributed statistics, one vector in 100,000 would be rejected.
CONFIDENCE_LEVEL = 0.99999
# With so many documents, a group's own estimate counts as much as those of the wider cohorts.
EQUAL_WEIGHT_COUNT = 25
_NON_WHITESPACE_PATTERN = r"[^ \t-\r]"
_IRREGULAR_WHITESPACE_PATTERN = r"[ \t-\r](?:[ \t-\r]++|(?<! ))"
_WORD_WINDOW_PATTERN = f"(?<![^ ])(?=({' '.join(['[^ ]++'] * WINDOW_WORDS)}))[^ ]++ ?"

# Each statistic, transformed towards a normal shape, with the least standard deviation that it is
# given. The added constants draw a short text, whose ratios are noisy, towards ordinary prose.
FEATURES = {
    "ln(n_words + 10)": 1.0,
    "ln((word_chars + 100) / (n_words + 20))": 0.05,
    "sqrt(n_symbols / (word_chars + 100))": 0.03,
    "sqrt(n_capitals / (word_chars + 100))": 0.05,
    "sqrt((word_chars - n_letters) / (word_chars + 100))": 0.07,
    "n_dup_lines / (n_lines + 3)": 0.06,
    "n_repeat_words / (n_words + 20)": 0.05,
}


def _count_repeated_words(windows: Column) -> Column:
    """The words covered by windows that occur at least twice; equal windows meet by sorting."""

    def repeated(in_order: Column) -> Column:
        def of_pair(entry: Column, at: Column) -> Column:
            following = get(in_order, at + 1)
            is_twin = substring_index(entry, "\n", 1) == substring_index(
                following, "\n", 1
            )
            return when(is_twin, array(entry, following))

        return flatten(array_compact(transform(in_order, of_pair)))

    def covered_by(entry: Column) -> Column:
        start = substring_index(entry, "\n", -1).cast("int")
        return sequence(start, start + WINDOW_WORDS - 1)

    placed = transform(
        windows, lambda text, at: concat(text, lit("\n"), at.cast("string"))
    )
    covered = flatten(transform(let(sort_array(placed), repeated), covered_by))
    all_differ = size(array_distinct(windows)) == size(windows)
    return when(all_differ, 0).otherwise(size(array_distinct(covered)))


def compute_text_statistics(
    rows: DataFrame, text: ColumnOrName, *carried: ColumnOrName
) -> DataFrame:
    """The `carried` columns and the counts that quality is judged by; all are 0 for a null text.

    Words are runs without ASCII white space. `word_chars` counts their code points, `n_dup_lines`
    the lines with a word that equal an earlier line, and `n_repeat_words` the words in five-word
    windows that occur twice or more, the first time included.
    """
    whole = make_valid_utf8(coalesce(text, lit("")))
    texts = rows.select(struct(*carried).alias("carried"), whole.alias("text"))
    spaced = trim(regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " "))
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
    )
    windows = regexp_extract_all("spaced", lit(_WORD_WINDOW_PATTERN), 1)
    texts = with_column_evaluated_once(texts, "spaced", spaced)
    parts = texts.withColumns({"lines": lines, "windows": windows})
    length = F.length("spaced")
    word_chars = F.length(replace("spaced", lit(" ")))

    def occurrences(pattern: str) -> Column:
        return regexp_count("spaced", lit(pattern))

    counts = {
        "n_words": length - word_chars + least(length, lit(1)),
        "word_chars": word_chars,
        "n_symbols": occurrences("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size("lines"),
        "n_letters": word_chars - occurrences(r"[^ a-z\p{L}\p{M}]"),
        "n_capitals": occurrences(r"\p{Lu}"),
    }
    return parts.select(
        "carried.*",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def _build_cohort_hierarchy(group: Column, depth: int) -> Column:
    """The names of the group and of each wider one, up to the whole corpus."""
    return array(*(to_json(F.slice(group, 1, kept)) for kept in range(depth, -1, -1)))


def _compute_cohort_weights(passed: DataFrame, even_weight_at: float) -> DataFrame:
    """For the `cohorts` of each group, the `weight` of each `cohort`; they add up to 1.

    A cohort takes its share of what the narrower ones have left, and the whole corpus takes the
    rest. The share rises with the square of its size, so that an outlier among a handful of
    documents cannot make itself look normal.
    """
    levels = passed.groupBy("cohorts").count().select("*", posexplode("cohorts"))
    levels = levels.toDF("cohorts", "count", "width", "cohort")
    sizes = levels.groupBy("cohort").agg(F.sum("count").alias("size"))
    is_corpus = col("width") == size("cohorts") - 1
    passed_on = 1 / (1 + (col("size") / even_weight_at) ** 2)
    narrower = Window.partitionBy("cohorts").orderBy("width")
    left = product(passed_on).over(narrower.rowsBetween(Window.unboundedPreceding, -1))
    weight = coalesce(left, lit(1.0)) * when(is_corpus, 1.0).otherwise(1 - passed_on)
    return skew_join(levels, sizes, ["cohort"]).withColumn("weight", weight)


def _compute_group_estimates(passed: DataFrame, even_weight_at: float) -> DataFrame:
    """For the `cohorts` of each group, the estimate that judges it and its `own_weight` there."""
    with scratch_space(passed.sparkSession) as keep:
        weights = stage(_compute_cohort_weights(passed, even_weight_at))
        members = stage(passed.select(explode("cohorts").alias("cohort"), "vector"))
        estimates = fit_robust_estimates(members, floors=list(FEATURES.values()))
        judging = blend_estimates(
            skew_join(weights, estimates, ["cohort"]), "cohorts", len(FEATURES)
        )
        own = weights.filter("width = 0").select(
            "cohorts", col("weight").alias("own_weight")
        )
        return keep(judging.join(own, "cohorts"))


def evaluate_quality(
    documents: DataFrame,
    identity: Sequence[ColumnOrName] = ("doc_id",),
    text: str = "text",
    groups: Sequence[str] = ("lang", "source"),
    level: float = CONFIDENCE_LEVEL,
    even_weight_at: float = EQUAL_WEIGHT_COUNT,
) -> DataFrame:
    """Per row: `identity`, the `text_statistics`, `base_failed`, `kept`, `distance` and `cohort`.

    Estimates use every document that passes the fixed rules, repeated rows as often as they occur.
    Null is a language or source like any other. Every group is fitted, and its centre and
    covariance are drawn towards those of its language and of the corpus: with n documents and k for
    `even_weight_at`, its `own_weight` is n^2 / (n^2 + k^2). Equal texts of a group get equal
    verdicts. Texts of any length count whole; null and empty ones fail the fixed rules, and have no
    `distance`. No rows give no rows, and columns that are not named here are ignored.
    """
    group = array(*(col(name).cast("string") for name in groups)).cast("array<string>")
    counted = compute_text_statistics(
        documents,
        text,
        struct(*identity).alias("identity"),
        _build_cohort_hierarchy(group, len(groups)).alias("cohorts"),
    )
    statistics = counted.columns[2:]
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    measured = stage(counted).withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
            "vector": array(*map(expr, FEATURES)),
        }
    )
    estimates = _compute_group_estimates(
        measured.filter(~col("base_failed")), even_weight_at
    )

    squared = when(~col("base_failed"), squared_mahalanobis_distance(len(FEATURES)))
    is_outlier = is_true(col("squared") > chi_square_quantile(level, len(FEATURES)))
    return (
        skew_join(measured, estimates, ["cohorts"], "left")
        .withColumn("squared", squared)
        .select(
            "identity.*",
            *statistics,
            "base_failed",
            (~col("base_failed") & ~is_outlier).alias("kept"),
            sqrt("squared").alias("distance"),
            col("cohorts")[0].alias("cohort"),
            "own_weight",
        )
    )
