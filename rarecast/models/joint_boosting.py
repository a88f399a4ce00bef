"""Train several gradient-boosted tree models jointly, following the algorithm of Spark ML's ``GBTClassifier``.

Spark ML fits one model at a time and stores full-width feature objects for every row. Here the rows are encoded as
small integers and shuffled once for all models, and each task aggregates its rows into weighted *cells* with the same
slots, bins and label. One scan of the cells builds the histograms for one level of every model's tree, and only the
merged histograms are collected. Features with low joint cardinality are *bundled*, so a scan looks them up and
aggregates them as a single feature.

Every bin boundary is a split candidate, whereas Spark ML skips rare bins that are absent from its 10,000-row sample.
Ties between splits go to the first slot, whereas in Spark ML they depend on rounding errors.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_position, coalesce, col, lit

from rarecast.functions.arrays import mix_hash64
from rarecast.models.binning import Bins
from rarecast.models.boosted import Node
from rarecast.runtime import choose_task_count

# Each chunk of rows is aggregated in Python memory. A task scans the cells of several chunks sequentially.
ROWS_PER_CHUNK = 400_000
BATCHES_PER_CHUNK = 50
CHUNKS_PER_TASK = 8
MERGE_FAN_IN = 32
MAX_COMBINATIONS = 4096
MIN_CELLS_PER_COMBINATION = 8

# Gains within this relative tolerance are tied, so the result does not depend on summation order.
_GAIN_RESOLUTION = 1e-10
_LEAVES_PER_WORD = 32

# The distinct code combinations of a group of features (feature x combination), and each cell's combination index.
FeatureBundle = tuple[np.ndarray, np.ndarray]
# The model ID, the bundles of all features, and each cell's label (-1 or +1), weight and current margin.
Block = tuple[int, list[FeatureBundle], np.ndarray, np.ndarray, np.ndarray]


class FoldView(NamedTuple):
    """One model's view of the data: fold ``held_out`` is excluded and missing numeric values are imputed with ``fill``."""

    held_out: int
    fill: float
    bins: Bins


class FeatureCodes(NamedTuple):
    """The integer code layout: 0 for a missing category, then the indicators, then the bins of each numeric feature."""

    n_indicators: int
    n_numbers: int
    n_bins: int

    def first_bin(self, numeric_idx: int) -> int:
        return 1 + self.n_indicators + numeric_idx * self.n_bins

    @property
    def size(self) -> int:
        return self.first_bin(self.n_numbers)


def build_training_blocks(
    df: DataFrame,
    n_rows: int,
    slot_cols: Sequence[str],
    numeric_cols: Sequence[str],
    views: Sequence[FoldView],
    codes: FeatureCodes,
) -> RDD[Block]:
    """Build each view's cells, using its held-out fold as the model ID. ``df`` needs ``fold``, ``label`` and ``copies``.

    Numeric values are shuffled as *global bin* indices over the union of all views' edges, which determine their bin
    in each view. Duplicate rows are pre-aggregated before the shuffle so that frequent cells do not cause skew. The
    views have similar bins, so rows are partitioned by those of the first view. A cell may span tasks.
    """
    n_buckets = choose_task_count(df.sparkSession, n_rows, ROWS_PER_CHUNK)
    max_rows = 2 * ROWS_PER_CHUNK
    # Missing values (NaN) sort after infinity, so the last global bin is reserved for them.
    edges = [
        np.unique(np.concatenate([*per_view, [np.inf]]))
        for per_view in zip(*(view.bins.edges for view in views))
    ]
    code_type = np.min_scalar_type(max(codes.size, len(views), *map(len, edges)))
    codes_by_global_bin = {
        held_out: [
            (
                np.searchsorted(view_edges, [*global_edges, fill])
                + codes.first_bin(numeric_idx)
            ).astype(code_type)
            for numeric_idx, (view_edges, global_edges) in enumerate(
                zip(bins.edges, edges)
            )
        ]
        for held_out, fill, bins in views
    }
    model_ids = list(codes_by_global_bin)

    def encode_for_model(model_id: int, features: np.ndarray) -> list[np.ndarray]:
        return [
            *features[: len(slot_cols)],
            *map(np.take, codes_by_global_bin[model_id], features[len(slot_cols) :]),
        ]

    def encode_and_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.Table.from_batches, batched(filter(len, batches), BATCHES_PER_CHUNK)
        ):
            global_bins = [
                np.searchsorted(global_edges, np.asarray(chunk[name]))
                for name, global_edges in zip(numeric_cols, edges)
            ]
            columns = [
                np.asarray(chunk[name]) for name in ("hidden_from", "label", *slot_cols)
            ]
            binned, inverse = _unique_columns(
                np.array([*columns, *global_bins], code_type)
            )
            weight = np.bincount(inverse, np.asarray(chunk["copies"]))
            hashes = reduce(
                lambda acc, column: mix_hash64(acc + column),
                encode_for_model(model_ids[0], binned[2:]),
                np.uint64(0),
            )
            bucket_ids = (hashes % np.uint64(n_buckets)).astype(
                np.min_scalar_type(n_buckets)
            )
            buckets, sizes = np.unique(bucket_ids, return_counts=True)
            indices_by_bucket = np.split(
                np.argsort(bucket_ids, kind="stable"), np.cumsum(sizes)[:-1]
            )
            yield pa.record_batch(
                {
                    "share": buckets.astype(np.int32),
                    "graded": [
                        binned.take(indices, axis=1).tobytes()
                        for indices in indices_by_bucket
                    ],
                    "weight": [
                        weight.take(indices).tobytes() for indices in indices_by_bucket
                    ],
                }
            )

    def aggregate_cells(packed_rows: Iterator[Row]) -> Iterator[Block]:
        for binned, counts in _iter_chunks(packed_rows, code_type, max_rows):
            distinct, distinct_idx = _unique_columns(binned[1:])
            for position, model_id in enumerate(model_ids, 1):
                weight = np.bincount(distinct_idx, counts * (binned[0] != position))
                if weight.any():
                    train = distinct.compress(weight > 0, axis=1)
                    cells, cell_idx = _unique_columns(
                        np.array([train[0], *encode_for_model(model_id, train[1:])])
                    )
                    sign = 2 * cells[0].astype(np.int8) - 1
                    weight = np.bincount(cell_idx, weight[weight > 0])
                    yield model_id, _bundle_features(cells[1:]), sign, _downcast_counts(
                        weight
                    ), np.zeros(len(sign))

    input_df = df.select(
        array_position(lit(model_ids), col("fold")).alias("hidden_from"),
        "label",
        "copies",
        *[coalesce(col(slot) + 1, lit(0)).alias(slot) for slot in slot_cols],
        *[col(name).cast("double") for name in numeric_cols],
    )
    bucketed_df = input_df.mapInArrow(
        encode_and_bucket, "share int, graded binary, weight binary"
    )
    n_tasks = choose_task_count(df.sparkSession, n_buckets, CHUNKS_PER_TASK)
    partitioned_df = bucketed_df.repartitionById(
        n_tasks, col("share") % n_tasks
    ).sortWithinPartitions("share")
    return partitioned_df.rdd.mapPartitions(aggregate_cells)


def _iter_chunks(
    packed_rows: Iterable[Row], code_type: np.dtype, max_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the binned rows and weights of each hash bucket, starting a new chunk once ``max_rows`` is reached."""
    binned, weights, n_rows, bucket = [], [], 0, None
    for row in packed_rows:
        if n_rows and (row.share != bucket or n_rows >= max_rows):
            yield np.hstack(binned), np.hstack(weights)
            binned, weights, n_rows = [], [], 0
        weights.append(np.frombuffer(row.weight))
        binned.append(
            np.frombuffer(row.graded, code_type).reshape(-1, len(weights[-1]))
        )
        n_rows = n_rows + len(weights[-1])
        bucket = row.share
    if n_rows:
        yield np.hstack(binned), np.hstack(weights)


def _unique_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of a small-integer matrix and the inverse indices that reconstruct it."""
    n_columns = matrix.shape[1]
    keys, n_keys = np.zeros(n_columns, np.int64), 1
    for row in matrix:
        radix = int(row.max()) - int(row.min()) + 1
        if n_keys * radix > np.iinfo(np.int64).max:
            keys = np.unique(keys, return_inverse=True)[1]
            n_keys = n_columns
        keys = keys * radix + (row - row.min())
        n_keys = n_keys * radix
    if n_keys <= 2 * n_columns:
        inverse = (np.cumsum(np.bincount(keys) > 0) - 1).take(keys)
    else:
        inverse = np.unique(keys, return_inverse=True)[1]
    unique_idx = np.empty(inverse.max() + 1, np.int64)
    unique_idx[inverse] = np.arange(n_columns)
    return matrix.take(unique_idx, axis=1), inverse


def _bundle_features(features: np.ndarray) -> list[FeatureBundle]:
    """Greedily bundle features in ascending order of cardinality while the combination count stays within the limit."""
    max_combinations = min(
        MAX_COMBINATIONS, features.shape[1] // MIN_CELLS_PER_COMBINATION
    )
    first, *rest = sorted(
        (_unique_columns(feature[None]) for feature in features),
        key=lambda bundle: bundle[0].size,
    )
    bundles = [first]
    for values, value_idx in rest:
        combinations, combination_idx = bundles[-1]
        (left_idx, right_idx), pair_idx = _unique_columns(
            np.array([combination_idx, value_idx])
        )
        if len(right_idx) <= max_combinations:
            bundles[-1] = (
                np.vstack(
                    [
                        combinations.take(left_idx, axis=1),
                        values.take(right_idx, axis=1),
                    ]
                ),
                pair_idx,
            )
        else:
            bundles.append((values, value_idx))
    return [
        (combinations, _downcast_counts(inverse)) for combinations, inverse in bundles
    ]


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max())))


def fit_boosted_models(
    blocks: RDD[Block],
    model_ids: Sequence[int],
    codes: FeatureCodes,
    tree_weights: Sequence[float],
    max_depth: int,
) -> dict[int, tuple[Node, ...]]:
    """Fit all models and return their nodes by model ID, with thresholds that lie between bin indices.

    The first tree is a regression on the labels; later trees fit the negative gradient of the logistic loss.
    """
    nodes = {model_id: [] for model_id in model_ids}
    previous_blocks = None
    with ExitStack() as cleanup:
        for tree_id, tree_weight in enumerate(tree_weights):
            # The JVM already holds blocks as bytes. A serialized cache would only compress them and decompress on each scan.
            cleanup.callback(
                blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).unpersist
            )
            trees = {
                model_id: _Tree(tree_id, codes, max_depth) for model_id in model_ids
            }
            while growing := {
                model_id: tree.routes() for model_id, tree in trees.items() if tree.open
            }:
                histograms = blocks.mapPartitions(
                    partial(_compute_histograms, growing, codes.size, tree_id == 0)
                )
                for model_id, histogram in histograms.treeReduce(
                    _merge_histograms, _merge_depth(histograms)
                ).items():
                    trees[model_id].extend(histogram)
            if previous_blocks:
                previous_blocks.unpersist()
            for model_id, tree in trees.items():
                nodes[model_id] += tree.nodes
            steps = {
                model_id: (tree.routes(), tree_weight * tree.leaf_values())
                for model_id, tree in trees.items()
            }
            previous_blocks, blocks = blocks, blocks.map(
                partial(_update_margins, steps)
            )
    return {model_id: tuple(model_nodes) for model_id, model_nodes in nodes.items()}


class _LeafBitmasks(NamedTuple):
    """A tree's ``leaves`` from left to right, and bitmasks of the ``reachable`` leaves, indexed by word and code.

    A code that goes right at a split masks out the leaves of the left subtree. A cell's exit leaf is the first leaf
    that none of its codes masks out (QuickScorer; Lucchese et al., 2015).
    """

    leaves: np.ndarray
    reachable: np.ndarray
    open: range

    def places(self, bundles: Sequence[FeatureBundle]) -> np.ndarray:
        """Return the index in ``leaves`` of each cell's exit leaf."""
        leaf_idx = None
        for word in self.reachable[::-1]:
            bundle_masks = (
                np.bitwise_and.reduce(word.take(combinations)).take(inverse)
                for combinations, inverse in bundles
            )
            mask = reduce(np.bitwise_and, bundle_masks)
            trailing_zeros = np.bitwise_count(~mask & (mask - 1)).astype(np.int64)
            leaf_idx = (
                trailing_zeros
                if leaf_idx is None
                else np.where(mask, trailing_zeros, leaf_idx + _LEAVES_PER_WORD)
            )
        return leaf_idx


class _Tree:
    """A regression tree grown level by level. ``open`` holds the frontier: the nodes of the deepest level."""

    def __init__(self, tree_id: int, codes: FeatureCodes, max_depth: int) -> None:
        self._number = tree_id
        self._codes = codes
        self._max_depth = max_depth
        self._depth = 0
        self.nodes = []
        self.open = range(1)
        self._splits = {}

    def routes(self) -> _LeafBitmasks:
        leaves, exclusions = [], []

        def visit(node_id: int) -> None:
            if node_id not in self._splits:
                leaves.append(node_id)
                return
            (low, high, left), start = self._splits[node_id], len(leaves)
            visit(left)
            exclusions.append((low, high, (1 << len(leaves)) - (1 << start)))
            visit(left + 1)

        visit(0)
        n_words = math.ceil(len(leaves) / _LEAVES_PER_WORD)
        word_type = np.dtype(f"<u{_LEAVES_PER_WORD // 8}")
        unreachable = np.zeros((n_words, self._codes.size), word_type)
        for low, high, mask in exclusions:
            words = np.frombuffer(
                mask.to_bytes(n_words * word_type.itemsize, "little"), word_type
            )
            unreachable[:, low : high + 1] |= words[:, None]
        return _LeafBitmasks(np.array(leaves), ~unreachable, self.open)

    def leaf_values(self) -> np.ndarray:
        return np.array([node.leaf_value or 0.0 for node in self.nodes])

    def extend(self, histogram: np.ndarray) -> None:
        """Split each open node at the candidate with the largest reduction in target variance."""
        n_indicators, n_numeric, n_bins = self._codes
        by_indicator, by_bin = np.split(histogram[..., 1:], [n_indicators], axis=-1)
        cumulative = (
            by_bin.reshape(2, -1, n_numeric, n_bins)
            .cumsum(axis=-1)
            .reshape(by_bin.shape)
        )
        total = cumulative[..., -1:]
        left = np.concatenate([total - by_indicator, cumulative], axis=-1)
        right = np.concatenate([by_indicator, total - cumulative], axis=-1)
        left_mean, right_mean = (
            sums / np.maximum(weights, 1) for weights, sums in (left, right)
        )
        gains = left[0] * right[0] * ((left_mean - right_mean) / total[0]) ** 2
        best_splits = (
            gains >= gains.max(axis=1, keepdims=True) * (1 - _GAIN_RESOLUTION)
        ).argmax(axis=1)
        if not self.nodes:
            self._add_leaf(*total[:, 0, 0])
        for i, (node_id, split_idx) in enumerate(zip(self.open, best_splits.tolist())):
            if (
                self._depth < self._max_depth
                and gains[i, split_idx] > np.finfo(float).eps
            ):
                self._split(node_id, split_idx, float(gains[i, split_idx]))
                self._add_leaf(*left[:, i, split_idx])
                self._add_leaf(*right[:, i, split_idx])
        self._depth += 1
        self.open = range(
            self.open.stop, len(self.nodes) if self._depth < self._max_depth else 0
        )

    def _add_leaf(self, weight: float, target_sum: float) -> None:
        self.nodes.append(
            Node(
                self._number,
                len(self.nodes),
                *[None] * 4,
                float(target_sum / weight),
                None,
                int(weight),
            )
        )

    def _split(self, node_id: int, split_idx: int, gain: float) -> None:
        """Convert a leaf to a split. ``split_idx`` identifies either an indicator or the last bin that goes left."""
        (n_indicators, _, n_bins), child = self._codes, len(self.nodes)
        if split_idx < n_indicators:
            slot, threshold, self._splits[node_id] = (
                split_idx,
                0.5,
                (split_idx + 1, split_idx + 1, child),
            )
        else:
            numeric_idx, last_bin = divmod(split_idx - n_indicators, n_bins)
            slot = n_indicators + numeric_idx
            threshold = last_bin + 0.5
            self._splits[node_id] = (
                split_idx + 2,
                self._codes.first_bin(numeric_idx + 1) - 1,
                child,
            )
        self.nodes[node_id] = self.nodes[node_id]._replace(
            slot=slot,
            threshold=threshold,
            left_node=child,
            right_node=child + 1,
            leaf_value=None,
            gain=gain,
        )


def _compute_histograms(
    growing: dict[int, _LeafBitmasks],
    n_codes: int,
    is_first: bool,
    blocks: Iterator[Block],
) -> Iterator[dict]:
    """Compute each model's histogram: the sums of weights, then of weighted targets, by open node and code."""
    # Pack the weight and weighted target into one complex number to accumulate both in a single operation.
    histograms = {
        model_id: np.zeros(len(bitmasks.open) * n_codes, complex)
        for model_id, bitmasks in growing.items()
    }
    for model_id, bundles, sign, weight, margin in blocks:
        if bitmasks := growing.get(model_id):
            bundles, n_open = [
                (combinations, inverse.astype(np.int64))
                for combinations, inverse in bundles
            ], len(bitmasks.open)
            # Cells in closed nodes map to a sentinel index after the open nodes.
            nodes = np.where(
                bitmasks.leaves < bitmasks.open.start,
                n_open,
                bitmasks.leaves - bitmasks.open.start,
            )
            leaf_idx = bitmasks.places(bundles)
            stats = weight.astype(complex)
            stats.imag = stats.real * (
                sign if is_first else 4 * sign / (1 + np.exp(2 * sign * margin))
            )
            for combinations, inverse in bundles:
                n_combinations = combinations.shape[1]
                sums = np.zeros((n_open + 1) * n_combinations, complex)
                np.add.at(
                    sums, (nodes * n_combinations).take(leaf_idx) + inverse, stats
                )
                nonzero_idx = np.flatnonzero(sums.real[: n_open * n_combinations] > 0)
                (node_idx, combination_idx), sums = np.divmod(
                    nonzero_idx, n_combinations
                ), sums.take(nonzero_idx)
                for feature_codes in combinations:
                    np.add.at(
                        histograms[model_id],
                        node_idx * n_codes + feature_codes.take(combination_idx),
                        sums,
                    )
    yield {
        model_id: np.reshape([histogram.real, histogram.imag], (2, -1, n_codes))
        for model_id, histogram in histograms.items()
    }


def _merge_histograms(
    tallies: dict[int, np.ndarray], others: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return {
        model_id: histogram + others[model_id]
        for model_id, histogram in tallies.items()
    }


def _merge_depth(tallies: RDD) -> int:
    return max(1, math.ceil(math.log(tallies.getNumPartitions(), MERGE_FAN_IN)))


def _update_margins(
    steps: dict[int, tuple[_LeafBitmasks, np.ndarray]], block: Block
) -> Block:
    """Return the block with the predictions of its model's latest tree added to the margins."""
    model_id, bundles, sign, weight, margin = block
    bitmasks, leaf_values = steps[model_id]
    return (
        model_id,
        bundles,
        sign,
        weight,
        margin + leaf_values.take(bitmasks.leaves).take(bitmasks.places(bundles)),
    )
