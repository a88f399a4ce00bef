"""Connected components, each labelled with its smallest node id."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from rarecast.functions.shapes import explode_records
from rarecast.runtime import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` from a two-column edge list, omitting each component's smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. The edge
    count never grows, and long chains converge in few iterations. Both sides of each join are checkpointed, which
    lets Spark split the skewed partitions of high-degree nodes across tasks.
    """
    oriented_df = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    edges = checkpoint(oriented_df.filter("high > low").distinct())
    for step in cycle((_large_star, _small_star)):
        nodes = _nodes_with_smaller_neighbours(edges)
        if not nodes.filter("degree > 1").count():
            return nodes.select("node", col("lowest").alias("component"))
        edges = checkpoint(step(edges, nodes))


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute component labels in memory within a single task, for nodes numbered from 0."""
    labels = np.arange(n_nodes)
    while (labels[left] != labels[right]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _nodes_with_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node that has a smaller neighbour, with its ``lowest`` neighbour and ``degree`` (1 in a star)."""
    high, low = col("high"), col("low")
    adjacency_df = edges.select(
        explode_records([{"node": high, "other": low}, {"node": low, "other": high}])
    )
    nodes = adjacency_df.groupBy("node").agg(
        F.min("other").alias("lowest"), count("*").alias("degree")
    )
    return checkpoint(nodes.filter("lowest < node"))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(nodes, col("low") == col("node"), "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its lowest neighbour."""
    joined_df = edges.join(nodes, col("high") == col("node"))
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("lowest").alias("low")).distinct()
