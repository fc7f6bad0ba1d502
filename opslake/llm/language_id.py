"""Identify languages with a sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded
sample using follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., "Ad
Click Prediction: a View from the Trenches", 2013). In each epoch, every shard starts from the
global state and the shards' updates are averaged. One in five examples is held out to fit the
softmax temperature that calibrates the probabilities.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    count,
    get,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from opslake.functions import ColumnOrName, as_column, is_true
from opslake.llm import batches
from opslake.operators.ordered import top_per_group
from opslake.sources.workspace import temporary_stages

UNDETERMINED = "und"
FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS
LONGEST_NGRAM = 3
# Cap the broadcast model size: above 128 languages, n-grams are hashed into fewer features.
MODEL_WEIGHTS = 1 << 24
_SLICE_BYTES = 256 * 1024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_SHARE = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `examples_per_language` caps the size of the training sample.

    In each epoch, every task trains on about `shard_bytes` of that sample.
    """

    examples_per_language: int = 2000
    epochs: int = 3
    shard_bytes: int = 512 * 1024
    learning_rate: float = 2.0
    smoothing: float = 0.05
    l1: float = 0.001
    l2: float = 0.001


def count_ngrams(
    texts: pa.Array, feature_bits: int = FEATURE_BITS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per lowercased text, returning row indices, feature indices and counts."""
    padded_texts = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    code_points = np.maximum(code_points, ord(" "))
    key_dtype = np.min_scalar_type(max(len(padded_texts), 1) * FEATURES)
    row_indices = np.repeat(
        np.arange(len(padded_texts), dtype=key_dtype), list(map(len, padded_texts))
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(LONGEST_NGRAM):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points[offset:]
        ) * _HASH_MULTIPLIER
        start_rows = row_indices[: len(hashes)]
        end_rows = row_indices[offset:]
        keys.append(
            (end_rows << FEATURE_BITS | hashes >> 32 - feature_bits)[
                start_rows == end_rows
            ]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(batches.is_run_start(keys))
    unique_keys = keys[run_starts].astype(np.int64)
    return (
        unique_keys >> FEATURE_BITS,
        unique_keys & FEATURES - 1,
        np.diff(run_starts, append=len(keys)),
    )


def compute_tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return each text's feature indices and L2-normalized values of (1 + log count) * idf."""
    row_indices, features, counts = count_ngrams(texts, len(idf).bit_length() - 1)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    row_starts = np.flatnonzero(batches.is_run_start(row_indices))
    values /= np.sqrt(np.add.reduceat(values**2, row_starts))[row_indices]
    return zip(np.split(features, row_starts[1:]), np.split(values, row_starts[1:]))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `weights` has a row per feature and a column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return temperature-scaled logits, one row per text."""
        vectors = compute_tf_idf(texts, self.idf)
        scores = [
            values @ self.weights.take(features, axis=0) for features, values in vectors
        ]
        return np.array(scores, np.float64) / self.temperature


def _has_letter(text: ColumnOrName) -> Column:
    return is_true(as_column(text).rlike(r"\p{L}"))


def _compute_idf(
    examples: DataFrame, document_count: int, feature_bits: int
) -> np.ndarray:
    def count_doc_frequencies(
        row_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_frequencies = np.zeros(1 << feature_bits, np.int64)
        for batch in row_batches:
            for row_slice in batches.iter_slices(batch["text"], _SLICE_BYTES):
                _, features, _ = count_ngrams(batch["text"][row_slice], feature_bits)
                doc_frequencies += np.bincount(features, minlength=1 << feature_bits)
        active_features = np.flatnonzero(doc_frequencies)
        yield pa.record_batch(
            {"feature": active_features, "documents": doc_frequencies[active_features]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, documents bigint"
    )
    features, counts = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    doc_frequencies = np.bincount(
        features.to_numpy(), counts.to_numpy(), 1 << feature_bits
    )
    return (1 + np.log((1 + document_count) / (1 + doc_frequencies))).astype(np.float32)


def _sample_per_language(
    examples: DataFrame, distinct_counts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Sample up to `max_per_language` distinct texts per language, deterministically by hash."""
    languages = sorted(distinct_counts)
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    # Downsample first so the data that is shuffled and ranked stays close to the final sample size.
    fraction = get(
        lit(
            [
                1.25 * max_per_language / distinct_counts[language]
                for language in languages
            ]
        ),
        label,
    )
    sample_key = pmod(xxhash64("text"), 2**53) / 2**53
    sampled = (
        examples.filter(sample_key < fraction)
        .select("text", label.alias("label"))
        .distinct()
    )
    return top_per_group(sampled, ["label"], [sample_key], max_per_language, "place")


def _compute_ftrl_weights(
    grad_sums: np.ndarray, grad_sq_sums: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Return the weights that minimise the cumulative regularised loss; L1 keeps most at zero."""
    thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - training.l1, 0)
    denominator = (
        training.smoothing + np.sqrt(grad_sq_sums)
    ) / training.learning_rate + training.l2
    return -thresholded / denominator


def _augment_with_excerpts(shard: pa.Table, seed: int) -> tuple[pa.Array, np.ndarray]:
    """Add a short excerpt of each text and shuffle, so the model also learns from short inputs."""
    rng = np.random.default_rng(seed)
    shard = shard.sort_by([("place", "ascending"), ("label", "ascending")])
    texts = shard["text"].to_pylist()
    for words in [text.split() for text in texts]:
        start = rng.integers(len(words))
        texts.append(" ".join(words[start : start + rng.integers(1, 6)]))
    order = rng.permutation(len(texts))
    return pa.array(texts).take(order), np.tile(shard["label"].to_numpy(), 2)[order]


def update_ftrl_state(
    state: np.ndarray,
    texts: pa.Array,
    labels: np.ndarray,
    idf: np.ndarray,
    training: TrainingConfig,
) -> None:
    """Apply one in-place FTRL update per text. `state` holds gradient and squared gradient sums."""
    for row_slice in batches.iter_slices(texts, _SLICE_BYTES):
        for (features, values), label in zip(
            compute_tf_idf(texts[row_slice], idf), labels[row_slice]
        ):
            grad_sums, grad_sq_sums = feature_state = state.take(features, axis=1)
            weights = _compute_ftrl_weights(grad_sums, grad_sq_sums, training)
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            grad_norm_delta = np.sqrt(grad_sq_sums + gradient**2) - np.sqrt(
                grad_sq_sums
            )
            grad_sums += gradient - grad_norm_delta / training.learning_rate * weights
            grad_sq_sums += gradient**2
            state[:, features] = feature_state


def _train_epoch(
    shards: DataFrame,
    idf: np.ndarray,
    state: np.ndarray,
    training: TrainingConfig,
    seed: int,
) -> None:
    """Train one epoch with a shard per partition, exchanging state only for active features."""
    shape = state.shape
    active_features = np.flatnonzero(state[1].any(axis=1))
    broadcast_state = shards.sparkSession.sparkContext.broadcast(
        (idf, active_features, state[:, active_features])
    )

    def train_shard(row_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard := list(row_batches):
            idf, active_features, initial_state = broadcast_state.value
            state_delta = np.zeros(shape, np.float32)
            state_delta[:, active_features] = initial_state
            texts, labels = _augment_with_excerpts(pa.Table.from_batches(shard), seed)
            update_ftrl_state(state_delta, texts, labels, idf, training)
            state_delta[:, active_features] -= initial_state
            flat_indices = np.flatnonzero(state_delta)
            yield from pa.table(
                {"cell": flat_indices, "change": state_delta.flat[flat_indices]}
            ).to_batches(1 << 16)

    updates = shards.mapInArrow(train_shard, "cell bigint, change float")
    flat_indices, mean_deltas = updates.groupBy("cell").avg("change").toArrow().columns
    broadcast_state.destroy()
    state.flat[flat_indices.to_numpy()] += mean_deltas.to_numpy()


def _compute_log_losses(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the total log loss at each temperature, for the true labels and for uniform targets."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    log_normalisers = [
        np.log(np.exp(shifted / temperature).sum(axis=1)).sum()
        for temperature in _TEMPERATURES
    ]
    scores = [
        [shifted[np.arange(len(labels)), labels].sum()],
        [shifted.mean(axis=1).sum()],
    ]
    return log_normalisers - scores / _TEMPERATURES


def _select_temperature(losses: np.ndarray, example_count: int) -> float:
    """Return the temperature with the lowest label-smoothed loss.

    Smoothing adds one uniform-target example, since perfect predictions would otherwise drive the
    temperature to zero.
    """
    return (
        float(_TEMPERATURES[np.argmin(example_count * losses[0] + losses[1])])
        if example_count
        else 1.0
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature with the lowest log loss, or 1 if there are no examples."""
    return _select_temperature(_compute_log_losses(logits, labels), len(labels))


def _calibrate_model(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    """Fit the model's temperature as in `fit_temperature`, aggregating the losses in Spark."""
    get_model = batches.cache_per_worker(
        examples.sparkSession, LanguageModel, *vars(model).values()
    )

    def compute_partial_losses(
        row_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in row_batches:
            for row_slice in batches.iter_slices(batch["text"], _SLICE_BYTES):
                logits = get_model().logits(batch["text"][row_slice])
                losses = _compute_log_losses(
                    logits, batch["label"][row_slice].to_numpy()
                ).ravel()
                yield pa.record_batch({"place": np.arange(len(losses)), "loss": losses})

    total_losses = (
        examples.mapInArrow(compute_partial_losses, "place bigint, loss double")
        .groupBy("place")
        .sum("loss")
    )
    losses = (
        total_losses.toArrow()
        .sort_by("place")[1]
        .to_numpy()
        .reshape(-1, len(_TEMPERATURES))
    )
    return replace(model, temperature=_select_temperature(losses, examples.count()))


def train_language_model(
    df: DataFrame,
    text: str = "text",
    label: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a language classifier on the labelled rows whose text contains a letter.

    Only the `text` and `label` columns are read, and any number of labels is supported. If no rows
    qualify, the returned model has no languages.
    """
    examples = df.filter(col(label).isNotNull() & _has_letter(text)).select(
        batches.sanitize_text(text).alias("text"),
        col(label).cast("string").alias("lang"),
    )
    counts_df = examples.groupBy("lang").agg(count("*"), approx_count_distinct("text"))
    language_counts = counts_df.collect()
    distinct_counts = {
        language: distinct_count for language, _, distinct_count in language_counts
    }
    if not distinct_counts:
        return LanguageModel(
            (), np.ones(FEATURES, np.float32), np.zeros((FEATURES, 0), np.float32)
        )
    feature_bits = min(
        FEATURE_BITS, max(MODEL_WEIGHTS // len(distinct_counts), 2).bit_length() - 1
    )
    idf = _compute_idf(
        examples, sum(text_count for _, text_count, _ in language_counts), feature_bits
    )
    state = np.zeros((2, len(idf), len(distinct_counts)), np.float32)
    with temporary_stages(df.sparkSession) as store:
        sample = store(
            _sample_per_language(
                examples, distinct_counts, training.examples_per_language
            )
        )
        is_calibration = col("place") % _CALIBRATION_SHARE == 0
        sample_bytes = (
            sample.filter(~is_calibration).agg(F.sum(octet_length("text"))).first()[0]
        )
        shard_count = math.ceil((sample_bytes or 1) / training.shard_bytes)
        shards = sample.filter(~is_calibration).repartitionById(
            shard_count, F.hash("text")
        )
        for epoch in range(training.epochs):
            _train_epoch(shards, idf, state, training, seed=epoch)
        model = LanguageModel(
            tuple(sorted(distinct_counts)), idf, _compute_ftrl_weights(*state, training)
        )
        return _calibrate_model(model, sample.filter(is_calibration))


def predict_language(df: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Return a struct column of `lang_pred` and `score` for `df`; see `with_language`."""
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined
    get_model = batches.cache_per_worker(
        df.sparkSession, LanguageModel, *vars(model).values()
    )

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = _softmax(get_model().logits(texts))
        predictions = pa.array(get_model().languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, probabilities.max(axis=1)], ["lang_pred", "score"]
        )

    predict_udf = batches.sliced_udf(
        predict, "lang_pred string, score double", _SLICE_BYTES
    )
    return when(_has_letter(text), predict_udf(batches.sanitize_text(text))).otherwise(
        undetermined
    )


def with_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole text, and `score`, its probability.

    Ties resolve to the language that sorts first. The result is `und` with a score of 0 if the text
    is null or contains no letters, or if the model has no languages. No shuffle is required,
    duplicate rows are preserved, and empty input produces empty output. Existing `lang_pred` and
    `score` columns are overwritten.
    """
    prediction = predict_language(df, model, text)
    return df.withColumns({name: prediction[name] for name in ("lang_pred", "score")})
