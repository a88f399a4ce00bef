"""Compute exact Shapley values for the features of a boosted-tree model (TreeSHAP; Lundberg et al., 2020).

The value of a feature coalition is the margin when splits on those features follow the row and all other splits
average their children, weighted by training row count. This game decomposes into one small game per leaf, which
depends on a row only through which features satisfy the path's split conditions. Each leaf's values are therefore
precomputed for every match pattern (Yang, 2021), and explaining a row takes one lookup per leaf.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    desc,
    lit,
    row_number,
)

from rarecast.functions.arrays import from_matrix, to_matrix
from rarecast.functions.shapes import explode_records, alias_columns
from rarecast.models.boosted import BoostedModel, Node
from rarecast.operators.cleaning import drop_missing
from rarecast.schema import INPUTS, NUMERIC_INPUTS


class _PathStep(NamedTuple):
    """A branch on the path to a leaf, with the fraction of the split's training rows that took it."""

    slot: int
    threshold: float
    goes_left: bool
    share: float


class _LeafGame(NamedTuple):
    """The features on a leaf's path, each feature's path steps, and the Shapley values by feature and match pattern."""

    players: list[int]
    turns: list[list[_PathStep]]
    values: np.ndarray
    empty_worth: float


def compute_contributions(model: BoostedModel, df: DataFrame) -> DataFrame:
    """Return one row per scorable person and feature, adding ``feature``, ``contribution`` and ``base_margin``.

    A person's contributions and the base margin sum to the model's margin. Requires no shuffle.
    """
    games = [
        _solve_leaf_game(model, path, weight * leaf.leaf_value)
        for tree_id, weight in enumerate(model.tree_weights)
        for leaf, path in _iter_leaf_paths(model, model.root(tree_id), [])
    ]

    @arrow_udf("array<double>")
    def explain(slot_values: pa.Array) -> pa.Array:
        slots = np.ascontiguousarray(to_matrix(slot_values).T)
        contributions = np.zeros((len(INPUTS), len(slot_values)))
        for game in games:
            pattern = np.zeros(len(slot_values), np.uint16)
            for steps in reversed(game.turns):
                pattern += pattern
                pattern += np.all(
                    [
                        (slots[step.slot] <= step.threshold) == step.goes_left
                        for step in steps
                    ],
                    axis=0,
                )
            pattern_idx = pattern.astype(np.intp)
            for feature_idx, values in zip(game.players, game.values):
                contributions[feature_idx] += values.take(pattern_idx)
        return from_matrix(contributions.T)

    scorable_df = drop_missing(model.fill(df), NUMERIC_INPUTS)
    explained_df = scorable_df.withColumn(
        "_values", explain(array(*[slot.value() for slot in model.slots]))
    )
    per_feature = explode_records(
        {"feature": name, "contribution": col("_values")[i]}
        for i, name in enumerate(INPUTS)
    )
    base_margin = float(sum(game.empty_worth for game in games))
    return explained_df.select(
        *scorable_df.columns, per_feature, lit(base_margin).alias("base_margin")
    )


def summarize_contributions(contributions_df: DataFrame, segment_col: str) -> DataFrame:
    """Rank features by mean absolute contribution within each segment, given the output of ``compute_contributions``."""
    importance_df = contributions_df.groupBy(segment_col, "feature").agg(
        *alias_columns(
            n_rows=count("*"), mean_abs_contribution=avg(F.abs("contribution"))
        )
    )
    rank_window = Window.partitionBy(segment_col).orderBy(
        desc("mean_abs_contribution"), "feature"
    )
    return importance_df.withColumn("feature_rank", row_number().over(rank_window))


def _iter_leaf_paths(
    model: BoostedModel, node: Node, path: list[_PathStep]
) -> Iterator[tuple[Node, list[_PathStep]]]:
    if node.slot is None:
        yield node, path
        return
    left, right = model.children(node)
    for child in (left, right):
        step = _PathStep(
            node.slot,
            node.threshold,
            child is left,
            child.n_rows / (left.n_rows + right.n_rows),
        )
        yield from _iter_leaf_paths(model, child, [*path, step])


def _solve_leaf_game(
    model: BoostedModel, path: list[_PathStep], leaf_value: float
) -> _LeafGame:
    """Compute one leaf's Shapley values for every match pattern.

    The value function is a product: a known feature contributes 1 if it matches the path and 0 otherwise, and an
    unknown feature contributes its cover fraction. A Shapley value is then the integral over t of the marginal
    contribution when each other feature is known with probability t (Owen, 1972). The integrand is a polynomial,
    so Gauss-Legendre quadrature is exact.
    """
    steps_by_feature: dict[int, list[_PathStep]] = {}
    for step in path:
        steps_by_feature.setdefault(
            INPUTS.index(model.slots[step.slot].feature), []
        ).append(step)
    n_features = len(steps_by_feature)
    cover_fractions = np.array(
        [np.prod([step.share for step in steps]) for steps in steps_by_feature.values()]
    )
    matches = np.arange(2**n_features)[:, None] >> np.arange(n_features) & 1

    values = np.zeros(matches.shape)
    for point, weight in zip(*_QUADRATURE):
        factors = cover_fractions + (point + 1) / 2 * (matches - cover_fractions)
        values += (
            weight
            / 2
            * (matches - cover_fractions)
            * factors.prod(axis=1, keepdims=True)
            / factors
        )
    return _LeafGame(
        list(steps_by_feature),
        list(steps_by_feature.values()),
        leaf_value * values.T.copy(),
        leaf_value * cover_fractions.prod(),
    )


_QUADRATURE = np.polynomial.legendre.leggauss(len(INPUTS) // 2 + 1)
