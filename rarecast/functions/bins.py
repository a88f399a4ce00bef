"""Column expressions for binning numeric values. All bins are right-closed."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when

from rarecast.functions.shapes import nested_literal


def count_edges_below(value: Column, edges: Sequence[float]) -> Column:
    """Count the edges strictly below ``value`` using binary search. ``edges`` must be sorted ascending."""
    edge_array = nested_literal([float(edge) for edge in edges], "array<double>")
    strides = nested_literal(
        [2**bit for bit in reversed(range(len(edges).bit_length()))], "array<int>"
    )

    def search_step(acc: Column, stride: Column) -> Column:
        return when(get(edge_array, acc + stride - 1) < value, acc + stride).otherwise(
            acc
        )

    return aggregate(strides, lit(0), search_step)


def equal_width_edge(
    low: Column, high: Column, edge_index: Column | int, n_bins: int
) -> Column:
    """Return the equal-width bin edge at ``edge_index``, where edge 0 is ``low`` and edge ``n_bins`` is ``high``."""
    return low + edge_index * (high - low) / n_bins


def equal_width_bin(
    value: Column, low: Column, high: Column, n_bins: int, tolerance: float
) -> Column:
    """Return the zero-based bin index. Values within ``tolerance`` of an edge go in the lower bin to allow for rounding."""
    exceeds_edge = [
        value - equal_width_edge(low, high, edge_index, n_bins) > tolerance
        for edge_index in range(1, n_bins)
    ]
    return sum((flag.cast("int") for flag in exceeds_edge), lit(0))
