import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from rarecast.models import matrix
from rarecast.operators import rebalancing
from rarecast.plans import inputs, sampling
from rarecast.schema import DISCRETE_ATTRIBUTES, CONTINUOUS_INPUTS
from tests.support import examples, collect_sorted_tuples


def is_within_binomial_tolerance(count, n_trials, probability):
    return abs(count - n_trials * probability) <= 5 * math.sqrt(
        n_trials * probability * (1 - probability)
    )


def make_labelled_range(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).withColumn(
        "label", (col("id") < n_positive).cast("int")
    )


def test_random_split_assigns_each_id_to_one_subset(spark, medium_dir):
    split_pdf = sampling.random_split(spark, medium_dir).toPandas()
    assert (
        split_pdf.id.duplicated().any()
        and split_pdf.groupby("id").subset.nunique().max() == 1
    )
    for group in (
        split_pdf,
        split_pdf[split_pdf.stroke == 1],
        split_pdf[split_pdf.id < split_pdf.id.median()],
    ):
        assert is_within_binomial_tolerance(
            group[group.subset == "test"].id.nunique(), group.id.nunique(), 0.2
        )


def test_sample_with_replacement_has_poisson_counts(spark, medium_dir):
    n_patients = inputs.read_patients(spark, medium_dir).count()
    copies = (
        sampling.sample_with_replacement(spark, medium_dir)
        .toPandas()
        .groupby("id")
        .copy_no
    )
    assert (copies.max() == copies.nunique()).all() and copies.min().min() == 1
    for count in range(5):
        n_observed = (
            (copies.size() == count).sum() if count else n_patients - len(copies)
        )
        assert is_within_binomial_tolerance(
            n_observed, n_patients, math.exp(-2) * 2**count / math.factorial(count)
        )


def test_oversampling_preserves_majority_and_replicates_minority(spark, medium_dir):
    sizes = rebalancing.ClassSizes.of(inputs.read_patients(spark, medium_dir), "stroke")
    oversampled_sizes = rebalancing.ClassSizes.of(
        sampling.oversample_minority(spark, medium_dir), "stroke"
    )
    target = sizes.positive * (sizes.negative // sizes.positive)
    assert oversampled_sizes.negative == sizes.negative and abs(
        oversampled_sizes.positive - target
    ) <= 5 * math.sqrt(target)


def test_oversampling_detects_minority_and_requires_both_classes(spark):
    oversampled_df = rebalancing.oversample_minority(
        make_labelled_range(spark, 20, 400), "id", "label"
    )
    assert rebalancing.ClassSizes.of(oversampled_df, "label") == (
        pytest.approx(400, abs=100),
        400,
    )
    with pytest.raises(ValueError, match="Both classes"):
        rebalancing.oversample_minority(
            make_labelled_range(spark, 20, 0), "id", "label"
        )


def test_duplicate_rows_are_resampled_independently(spark):
    duplicates_df = make_labelled_range(spark, 3000, 1000).drop("id")
    oversampled_df = rebalancing.oversample_minority(
        duplicates_df, None, "label"
    ).where("label = 1")
    assert is_within_binomial_tolerance(
        oversampled_df.where("copy_no = 1").count(), 1000, 1 - math.exp(-3)
    )
    assert abs(oversampled_df.count() - 3000) <= 5 * math.sqrt(3000)


def test_chunked_oversampling_matches_unchunked(spark, monkeypatch):
    df = make_labelled_range(spark, 200, 2)
    unchunked_rows = collect_sorted_tuples(
        rebalancing.oversample_minority(df, "id", "label")
    )
    monkeypatch.setattr(rebalancing, "COPIES_PER_RUN", 7)
    assert (
        collect_sorted_tuples(rebalancing.oversample_minority(df, "id", "label"))
        == unchunked_rows
    )


def test_smote_interpolates_between_nearest_minority_neighbours(spark, medium_dir):
    patients = (
        matrix.build_training_examples(inputs.read_patients(spark, medium_dir))[1]
        .toPandas()
        .set_index("id")
    )
    minority = patients[patients.stroke == 1]
    samples = sampling.synthetic_minority_rows(spark, medium_dir).toPandas()
    n_copies = (len(patients) - len(minority)) // len(minority) - 1
    assert set(zip(samples.base_id, samples.copy_no)) == {
        (key, n + 1) for key in minority.index for n in range(n_copies)
    }

    base = minority.loc[samples.base_id]
    neighbour = minority.loc[samples.neighbour_id]
    minority_features = np.stack(minority.features)
    base_features = np.stack(base.features)
    neighbour_distances = np.linalg.norm(
        base_features - np.stack(neighbour.features), axis=1
    )
    pairwise_distances = np.array(
        [np.linalg.norm(minority_features - vector, axis=1) for vector in base_features]
    )
    n_closer = (pairwise_distances < neighbour_distances[:, None] - 1e-9).sum(axis=1)
    assert (samples.base_id != samples.neighbour_id).all() and n_closer.max() == 5
    assert is_within_binomial_tolerance(
        (n_closer == 5).sum(), len(samples), 0.2
    ) and is_within_binomial_tolerance((samples.gap < 0.3).sum(), len(samples), 0.3)
    for name in CONTINUOUS_INPUTS:
        start = base[name].values
        end = neighbour[name].values
        np.testing.assert_allclose(samples[name], start + samples.gap * (end - start))
    assert (
        samples[list(DISCRETE_ATTRIBUTES)].values
        == base[list(DISCRETE_ATTRIBUTES)].values
    ).all()


@pytest.mark.parametrize("n_positive", [0, 1, 4])
def test_smote_returns_no_samples_without_neighbours_or_imbalance(spark, n_positive):
    df = examples(spark, np.arange(9)[:, None], np.arange(9) < n_positive)
    assert rebalancing.generate_smote_samples(df, []).isEmpty()


def count_fold_assignments(pairs, n_folds):
    """Count the expected (key, label, fold) assignments for stratified folds. Null keys sort first."""
    counts = Counter()
    for label in {label for _, label in pairs}:
        keys = sorted(
            (key for key, row_label in pairs if row_label == label),
            key=lambda key: -math.inf if key is None else key,
        )
        counts.update(
            (key, label, n_folds * rank // len(keys)) for rank, key in enumerate(keys)
        )
    return counts
