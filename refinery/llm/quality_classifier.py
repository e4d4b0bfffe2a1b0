"""Score document quality using kernel ridge regression over text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so each partition's
contribution to the normal equations has a fixed size. Isotonic regression on leave-one-out scores
calibrates the ridge score to a probability. Training uses all labelled rows, without sampling.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, posexplode, stddev_pop

from refinery.llm import arrays
from refinery.llm.documents import with_labels
from refinery.sources.scratch import scratch_scope, stage

KEEP_THRESHOLD = 0.3

# Character classes whose proportions in a text are used as statistics.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&|<>=+^~\\_{}[]",
)
_N_STATISTICS = len(_CHARACTER_CLASSES) + 7
_BLOCK_ROWS = 2048
_CALIBRATION_STEPS = 500


class RandomFourierFeatures(NamedTuple):
    """Maps statistics to features whose dot products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies + self.phases
        return np.sqrt(2 / len(self.phases)) * np.cos(angles)


class QualityModel(NamedTuple):
    """Fitted model. Out-of-distribution text gets the ridge score `prior`, the positive label rate."""

    features: RandomFourierFeatures
    weights: np.ndarray
    prior: float
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. Null is scored as an empty string."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = [np.zeros(0)]
            for batch in arrays.slices([pa.record_batch([texts], ["text"])]):
                raw_scores = (
                    self.prior
                    + self.features(compute_text_features(batch["text"])) @ self.weights
                )
                scores.append(
                    np.interp(raw_scores, self.ridge_scores, self.probabilities)
                )
            return pa.array(np.concatenate(scores))

        return quality_score(text)


def classify(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if score >= `threshold`) based on each row's text.

    Existing columns with those names are overwritten. Null and empty texts are also scored, and no
    shuffle is needed.
    """
    scored = docs.withColumn("score", model.score(col("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the documents labelled 0 or 1 in `labels` (doc_id, quality).

    `bandwidth` is the kernel width in standard deviations of the statistics. Duplicate documents
    count once per occurrence. Rows with null ids or labels are skipped, and other columns are
    ignored. With a single class every score equals that label; with no labels every score is 0.5.
    """
    with scratch_scope():
        labelled = with_labels(docs.select("doc_id", "text"), labels).select(
            "text", "label"
        )
        examples = stage(
            labelled.mapInArrow(_featurize_batches, "values array<double>, label int")
        ).rows
        moments = sorted(
            examples.select("label", posexplode("values"))
            .groupBy("pos")
            .agg(avg("col"), stddev_pop("col"), avg("label"))
            .collect()
        )
        default_moments = [(index, 0, 1, 0.5) for index in range(_N_STATISTICS)]
        _, means, stddevs, (prior, *_) = np.array(moments or default_moments, float).T

        rng = np.random.default_rng(seed)
        length_scales = bandwidth * np.maximum(stddevs, 0.01)
        frequencies = (
            rng.normal(size=(_N_STATISTICS, n_features)) / length_scales[:, None]
        )
        feature_map = RandomFourierFeatures(
            means, frequencies, rng.uniform(0, 2 * np.pi, n_features)
        )

        gram, moment = _normal_equations(examples, feature_map, prior)
        # Avoid `inv`: OpenBLAS's threaded LU can deadlock in a process that has forked the JVM.
        inverse = np.linalg.pinv(gram + ridge * np.eye(n_features), hermitian=True)
        model = QualityModel(
            feature_map, inverse @ moment, prior, np.zeros(1), np.full(1, prior)
        )
        return _calibrate(model, examples, inverse) if moments else model


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of statistics per text. Ratios are square-rooted to spread out small values."""
    data, bounds = arrays.concat_texts(arrays.to_utf8_bytes(texts))
    words = arrays.find_words(data)
    word_bounds = np.searchsorted(words.starts, bounds)
    n_words = np.diff(word_bounds)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, bounds[1:-1])]
    )
    n_non_whitespace = np.diff(bounds) - byte_counts[:, list(b" \t\n\v\f\r")].sum(
        axis=1
    )
    class_counts = np.column_stack(
        [byte_counts[:, list(chars)].sum(axis=1) for chars in _CHARACTER_CLASSES]
    )
    repeats = np.array(
        [_count_repeats(hashes) for hashes in np.split(words.hashes, word_bounds[1:-1])]
    )
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(n_non_whitespace, 1)[:, None]),
            np.sqrt(repeats / np.maximum(n_words, 1)[:, None]),
            np.log1p(n_words),
            np.log1p(n_non_whitespace / np.maximum(n_words, 1)),
            np.log1p(n_words / byte_counts[:, ord("\n")]),
        ]
    )


def isotonic_regression(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the closest non-decreasing sequence using the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(means, weights):
        size = 1
        while pools and pools[-1][0] >= mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight = weight + prev_weight
            size = size + prev_size
        pools.append((mean, weight, size))
    return np.repeat([pool[0] for pool in pools], [pool[2] for pool in pools])


def _count_repeats(word_hashes: np.ndarray) -> tuple[int, int, int, int]:
    """Count repeats of any word, of the most frequent word, of the previous word and of 5-grams."""
    word_counts = np.diff(arrays.run_bounds(np.sort(word_hashes)))
    ngrams = arrays.hash_windows(word_hashes, 5)
    return (
        len(word_hashes) - len(word_counts),
        word_counts.max(initial=1) - 1,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        len(ngrams) - len(arrays.distinct(ngrams)),
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slices(batches):
        values = arrays.to_list_array(list(compute_text_features(batch["text"])))
        yield pa.record_batch([values, batch["label"]], ["values", "label"])


def _iter_feature_blocks(
    batches: Iterator[pa.RecordBatch], feature_map: RandomFourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (features, labels) in blocks of up to `_BLOCK_ROWS` examples."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            statistics = block["values"].flatten().to_numpy().reshape(len(block), -1)
            yield feature_map(statistics), block["label"].to_numpy()


def _normal_equations(
    examples: DataFrame, feature_map: RandomFourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y from per-partition partial sums, aggregated by cell in Spark."""
    n_features = len(feature_map.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for features, labels in _iter_feature_blocks(batches, feature_map):
            sums += features.T @ np.column_stack([features, labels - prior])
        cells = np.flatnonzero(sums)
        yield pa.record_batch([cells, sums.ravel()[cells]], ["cell", "value"])

    cells = examples.mapInArrow(sum_partition, "cell long, value double").groupBy(
        "cell"
    )
    total = np.zeros((n_features, n_features + 1))
    for cell, value in cells.sum("value").collect():
        total.flat[cell] = value
    return total[:, :n_features], total[:, n_features]


def _calibrate(
    model: QualityModel, examples: DataFrame, inverse: np.ndarray
) -> QualityModel:
    """Calibrate the model with isotonic regression on leave-one-out scores."""

    def compute_loo_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, labels in _iter_feature_blocks(batches, model.features):
            leverage = ((features @ inverse) * features).sum(axis=1)
            scores = (model.prior + features @ model.weights - leverage * labels) / (
                1 - leverage
            )
            yield pa.record_batch([scores.clip(0, 1), labels], ["score", "label"])

    score_bins = (
        examples.mapInArrow(compute_loo_scores, "score double, label int")
        .groupBy(F.round(col("score") * _CALIBRATION_STEPS) / _CALIBRATION_STEPS)
        .agg(avg("label"), count("*"))
    )
    scores, means, counts = np.array(sorted(score_bins.collect()), float).T
    return model._replace(
        ridge_scores=scores, probabilities=isotonic_regression(means, counts).clip(0, 1)
    )
