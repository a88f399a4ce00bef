"""Filter low-quality documents using two heuristic rules and an isolation forest over their rule statistics.

The forest is trained on good documents, and the anomaly threshold is tuned on the labelled documents.
Scoring needs no shuffle. Each row is classified by its text alone, so duplicate rows and rows with a null id are
handled like any other. Null and empty texts fail the base rules.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, lit

from rarecast.functions.arrays import from_matrix, to_matrix
from rarecast.functions.draws import uniform
from rarecast.llm import batches
from rarecast.llm.isolation import IsolationForest
from rarecast.llm.tables import select_ids_and_texts, materialise_for_join
from rarecast.llm.text_rules import compute_rule_statistics
from rarecast.runtime import checkpoint

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Jitter added to the training sample, so a rate is not anomalous merely because it is 0 in most good documents.
TOLERANCE = 0.1

MIN_GOOD_EXAMPLES = 32
DEFAULT_THRESHOLD = 0.75
SCORE_STEPS = 1000

REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

Statistics = dict[str, np.ndarray]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityModel:
    """A fitted isolation forest and the maximum anomaly score at which a document is kept."""

    forest: IsolationForest
    threshold: float

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``REPORTED_STATISTICS``, ``base_failed``, ``kept`` and ``anomaly_score`` per row."""
        return (
            select_ids_and_texts(docs)
            .select("doc_id", self._verdict().alias("verdict"))
            .select("doc_id", "verdict.*")
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality filter, preserving all columns."""
        return docs.filter(self._verdict()["kept"])

    def _verdict(self) -> Column:
        forest, threshold = self.forest, self.threshold

        def classify(stats: Statistics) -> pa.Array:
            failed = fails_base_rules(stats)
            scores = forest.scores(_compute_features(stats))
            verdict = {
                "base_failed": failed,
                "kept": ~failed & (scores <= threshold),
                "anomaly_score": scores,
            }
            return pa.record_batch(
                {name: stats[name] for name in REPORTED_STATISTICS} | verdict
            ).to_struct_array()

        stats_ddl = "".join(f"{name} bigint, " for name in REPORTED_STATISTICS)
        return _map_text_statistics(
            classify,
            stats_ddl + "base_failed boolean, kept boolean, anomaly_score double",
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = 64,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on ``docs`` and ``labels`` (``doc_id``; ``quality`` 1 for good and 0 for bad).

    The forest is trained on a deterministic sample of at most ``n_trees * rows_per_tree`` good documents. The
    threshold minimises errors over all labelled documents that pass the base rules. Other label values are ignored,
    and a document with conflicting labels counts as bad. With fewer than ``MIN_GOOD_EXAMPLES`` good documents, a
    warning is logged and the sample is drawn from all documents that pass the base rules. The threshold then
    deviates from ``DEFAULT_THRESHOLD`` only as far as the good and bad labels require.
    """
    texts = select_ids_and_texts(docs)
    quality = col("quality")
    doc_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min(quality) == 1).alias("good"))
    )
    examples = _filter_and_extract_features(
        texts.join(materialise_for_join(doc_labels), "doc_id")
    )
    sample = _sample(examples.filter("good"), n_trees * rows_per_tree, seed)
    if len(sample) >= MIN_GOOD_EXAMPLES:
        forest = IsolationForest.grow(sample, n_trees, rows_per_tree, seed)
        return QualityModel(forest, _best_threshold(forest, examples))
    logger.warning(
        "Only %d good labelled documents: the forest is grown on a sample of all documents",
        len(sample),
    )
    corpus = _filter_and_extract_features(texts)
    forest = IsolationForest.grow(
        _sample(corpus, n_trees * rows_per_tree, seed), n_trees, rows_per_tree, seed
    )
    return QualityModel(
        forest, _estimate_small_sample_threshold(forest, examples, corpus)
    )


def fails_base_rules(stats: Statistics) -> np.ndarray:
    """Return a mask of documents that are too short or have too high a share of words in repeated passages."""
    return (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )


def _compute_features(stats: Statistics) -> np.ndarray:
    """Compute rates on a comparable scale. Denominators are smoothed to limit the effect of one unusual word or line."""
    words = stats["n_words"] + MIN_WORDS
    lines = stats["n_lines"] + MIN_WORDS
    word_stats = (
        "n_symbols",
        "n_repeat_words",
        "n_upper_words",
        "n_letterless_words",
        "n_echo_words",
    )
    word_length = np.log1p(stats["word_chars"] / np.maximum(stats["n_words"], 1)) / 4
    return np.column_stack(
        [
            *[stats[name] / words for name in word_stats],
            stats["n_dup_lines"] / lines,
            word_length,
        ]
    )


def _map_text_statistics(func: Callable[[Statistics], pa.Array], dtype: str) -> Column:
    """Apply ``func`` to the rule statistics of the ``text`` column in an Arrow UDF."""

    @arrow_udf(dtype)
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(compute_rule_statistics(chunk))
                for _, chunk in batches.iter_text_slices(texts)
            ]
        )

    return statistics_udf(col("text").cast("string"))


def _filter_and_extract_features(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``features``, checkpoint, and return the rows that pass the base rules."""

    def compute_features_or_null(stats: Statistics) -> pa.Array:
        return pc.if_else(
            fails_base_rules(stats), None, from_matrix(_compute_features(stats))
        )

    with_features = texts.withColumn(
        "features", _map_text_statistics(compute_features_or_null, "array<double>")
    )
    return checkpoint(with_features.drop("text")).filter("features IS NOT NULL")


def _sample(examples: DataFrame, size: int, seed: int) -> np.ndarray:
    """Sample up to ``size`` feature vectors and add jitter. Only about ``2 * size`` rows in total reach the sort."""
    draw = uniform(seed, "forest", "doc_id", "features")
    sampled = (
        examples.filter(draw * examples.count() < 2 * size + MIN_GOOD_EXAMPLES)
        .orderBy(draw)
        .limit(size)
    )
    features = np.array([row.features for row in sampled.select("features").collect()])
    return features + np.random.default_rng(seed).uniform(
        -TOLERANCE, TOLERANCE, features.shape
    )


def _best_threshold(forest: IsolationForest, examples: DataFrame) -> float:
    """Return the median of the minimum-error thresholds, using a histogram of all example scores."""
    best_bins = _min_error_indices(_score_histogram(forest, examples))
    return int(best_bins[len(best_bins) // 2]) / SCORE_STEPS


def _estimate_small_sample_threshold(
    forest: IsolationForest, examples: DataFrame, corpus: DataFrame
) -> float:
    """Return the minimum-error threshold closest to ``DEFAULT_THRESHOLD``.

    Documents that pass the default threshold are pseudo-labelled as good, with a total weight equal to the number of
    missing good examples. Otherwise one typical document labelled as bad could cause most of the corpus to be rejected.
    """
    default_bin = round(DEFAULT_THRESHOLD * SCORE_STEPS)
    histogram = _score_histogram(forest, examples).astype(float)
    inlier_counts = _score_histogram(forest, corpus.withColumn("good", lit(True)))[
        1, : default_bin + 1
    ]
    n_missing = max(MIN_GOOD_EXAMPLES - histogram[1].sum(), 0)
    histogram[1, : default_bin + 1] += (
        n_missing * inlier_counts / max(inlier_counts.sum(), 1)
    )
    best_bins = _min_error_indices(histogram)
    return int(best_bins[np.abs(best_bins - default_bin).argmin()]) / SCORE_STEPS


def _score_histogram(forest: IsolationForest, examples: DataFrame) -> np.ndarray:
    """Count the bad (row 0) and good (row 1) examples in each anomaly score bin."""

    @arrow_udf("double")
    def anomaly_score(features: pa.Array) -> pa.Array:
        return pa.array(forest.scores(to_matrix(features)))

    score_bin = ceil(anomaly_score("features") * SCORE_STEPS).alias("step")
    histogram = np.zeros((2, SCORE_STEPS + 1), int)
    for is_good, bin_index, n_docs in (
        examples.select("good", score_bin).groupBy("good", "step").count().collect()
    ):
        histogram[int(is_good), bin_index] = n_docs
    return histogram


def _min_error_indices(histogram: np.ndarray) -> np.ndarray:
    bad_accepted, good_accepted = histogram.cumsum(axis=1)
    errors = bad_accepted + (good_accepted[-1] - good_accepted)
    return np.flatnonzero(errors == errors.min())
