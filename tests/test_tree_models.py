import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from rarecast.models import matrix
from rarecast.operators.cleaning import encode_categories
from rarecast.plans import inputs, training
from rarecast.schema import INPUT_FIELDS, INPUTS
from tests.support import (
    examples,
    collect_labelled_with_age,
    compute_pairwise_auc,
    table,
)


def make_noisy_examples(spark, n_rows):
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.random((n_rows, 2)), rng.integers(0, 2, (n_rows, 2))]
    )
    return examples(
        spark,
        features,
        rng.random(n_rows) < features[:, :2].mean(axis=1),
        np.arange(n_rows) % 2,
    )


def gini(n_rows, n_positive):
    return 2 * n_positive * (n_rows - n_positive) / n_rows


def entropy(n_rows, n_positive):
    return -sum(
        n * np.log(np.maximum(n, 1) / n_rows) for n in (n_positive, n_rows - n_positive)
    )


def compute_reference_leaf_counts(
    train_points, labels, query_points, max_depth, impurity=gini
):
    """Fit an in-memory tree with exhaustive split search and return the row and positive counts of each query's leaf."""
    leaf_counts = np.tile([len(labels), labels.sum()], (len(query_points), 1))
    order = train_points.argsort(axis=0)
    values = np.take_along_axis(train_points, order, axis=0)
    left_positives = labels[order].cumsum(axis=0)[:-1]
    left_sizes = np.arange(1, len(labels))[:, None]
    cost = impurity(left_sizes, left_positives) + impurity(
        len(labels) - left_sizes, labels.sum() - left_positives
    )
    cost[values[1:] == values[:-1]] = np.inf
    if max_depth and cost.min(initial=np.inf) < impurity(len(labels), labels.sum()):
        split_index, feature = np.unravel_index(cost.argmin(), cost.shape)
        threshold = values[split_index : split_index + 2, feature].mean()
        for compare in (np.less_equal, np.greater):
            train_mask = compare(train_points[:, feature], threshold)
            query_mask = compare(query_points[:, feature], threshold)
            leaf_counts[query_mask] = compute_reference_leaf_counts(
                train_points[train_mask],
                labels[train_mask],
                query_points[query_mask],
                max_depth - 1,
                impurity,
            )
    return leaf_counts


def test_decision_tree_has_exact_node_counts_and_near_optimal_splits(spark, medium_dir):
    patients = encode_categories(
        matrix.trainable(inputs.read_patients(spark, medium_dir)), INPUT_FIELDS
    ).toPandas()
    nodes = training.train_decision_tree(spark, medium_dir).orderBy("node_no").collect()
    rows_by_node = {1: patients}
    for node in nodes:
        rows = rows_by_node.pop(node.node_no)
        assert node[3:] == (
            len(rows),
            rows.stroke.sum(),
            2 * rows.stroke.sum() > len(rows),
        )
        if node.feature:
            left_mask = rows[node.feature] <= node.threshold
            rows_by_node |= {
                2 * node.node_no: rows[left_mask],
                2 * node.node_no + 1: rows[~left_mask],
            }
    assert not rows_by_node and nodes[-1].node_no < 32

    features = patients[list(INPUTS)].to_numpy(float)
    root_impurity = gini(*nodes[0][3:5])
    sizes, positives = compute_reference_leaf_counts(
        features, patients.stroke.values, features, 4
    ).T
    leaf_impurity = sum(
        gini(node.n_rows, node.n_positive) for node in nodes if not node.feature
    )
    assert root_impurity - leaf_impurity > 0.95 * (
        root_impurity - (gini(sizes, positives) / sizes).sum()
    )


def test_out_of_bag_risks_are_calibrated_and_rank_patients(spark, medium_dir):
    scored = collect_labelled_with_age(
        training.full_depth_forest(spark, medium_dir), medium_dir, "patients"
    )
    patients = matrix.trainable(inputs.read_patients(spark, medium_dir)).toPandas()
    conflicting_label_ids = patients.id[
        patients.groupby(list(INPUTS)).stroke.transform("nunique") > 1
    ]
    assert (
        len(scored) == len(patients)
        and (
            (scored.in_risk == scored.stroke) | scored.id.isin(conflicting_label_ids)
        ).all()
    )
    assert 35 < scored.n_out.mean() < 39 and scored.out_risk.mean() == pytest.approx(
        scored.stroke.mean(), abs=0.02
    )
    assert (
        compute_pairwise_auc(scored.out_risk, scored.stroke)
        > compute_pairwise_auc(scored.age, scored.stroke) - 0.04
    )


def test_rebalanced_boosting_meets_minimum_recall_for_both_classes(spark, medium_dir):
    scored = collect_labelled_with_age(
        training.train_boosted_trees(spark, medium_dir), medium_dir
    )
    assert (scored.prediction == scored.stroke).groupby(
        scored.stroke
    ).mean().min() > 0.6
    assert compute_pairwise_auc(scored.risk, scored.stroke) > compute_pairwise_auc(
        scored.age, scored.stroke
    )


def test_reloaded_model_produces_identical_scores(spark, small_dir):
    scored = training.model_save_and_reload(spark, small_dir).toPandas()
    assert scored.risk_before.between(0, 1).all() and scored.risk_before.nunique() > 10
    assert (scored.risk_before == scored.risk_after).all()
