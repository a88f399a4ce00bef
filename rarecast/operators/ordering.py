"""Ranks and running totals within groups of any size.

A plain window sends each group to one task. Here rows are range-partitioned instead, so a large group spans
many tasks. Each *segment* (the rows of one group in one range) is processed independently, then adjusted using
an offset table with one row per segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from rarecast.functions.bins import count_edges_below
from rarecast.functions.shapes import group_key, alias_columns
from rarecast.operators.lookup import join_lookup
from rarecast.runtime import checkpoint

SortOrder = Sequence[str | Column]


def add_row_positions(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add the zero-based ``position`` within each group, sorted by ``order_by``, and ``group_size``. Rows are shuffled once."""
    partitioned_df = _partition_by_range(df, group_cols, order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    numbered_df = checkpoint(
        partitioned_df.withColumn("_serial", monotonically_increasing_id())
    )
    segments_df = numbered_df.groupBy("_piece").agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    offset, total = _segment_offset_and_total("_size")
    offsets_df = segments_df.select(
        "_piece", (offset - col("_first")).alias("_shift"), total.alias("group_size")
    )
    position = (col("_serial") + col("_shift")).alias("position")
    return join_lookup(numbered_df, checkpoint(offsets_df), ["_piece"]).select(
        *df.columns, position, "group_size"
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``running_<column>``, which includes the current row, and ``total_<column>`` for each of ``sum_cols``.

    ``order_col`` must be numeric and unique within each group; null sorts lowest. Range bounds are approximate
    quantiles, so each row is assigned to its range locally and is shuffled only once.
    """
    checkpointed_df = checkpoint(df)
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = checkpointed_df.approxQuantile(
        order_col, [i / n_ranges for i in range(1, n_ranges + 1)], 0.25 / n_ranges
    )
    range_id = count_edges_below(col(order_col), edges)
    segmented_df = checkpointed_df.withColumn(
        "_piece", _segment_key(group_cols, -range_id if descending else range_id)
    )
    subtotals_df = segmented_df.groupBy("_piece").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    order_by = desc(order_col) if descending else asc(order_col)
    segment_window = (
        Window.partitionBy("_piece")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_cols, result_cols = [], []
    for name in sum_cols:
        offset, total = _segment_offset_and_total(name)
        offset_cols += [offset.alias(f"_before_{name}"), total.alias(f"total_{name}")]
        running_total = col(f"_before_{name}") + F.sum(name).over(segment_window)
        result_cols += [running_total.alias(f"running_{name}"), f"total_{name}"]
    return segmented_df.join(
        subtotals_df.select("_piece", *offset_cols), "_piece"
    ).select(*df.columns, *result_cols)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a one-based rank in ``rank_col`` if given.

    Spark pushes limits of up to 1,000 down to each map task, so skewed groups are truncated before the shuffle.
    """
    ranked_df = df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    top_df = ranked_df.filter(col("_rank") <= n)
    return (
        top_df.withColumnRenamed("_rank", rank_col)
        if rank_col
        else top_df.drop("_rank")
    )


def top_n_rows(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, with a one-based ``rank_col`` as the first column. Each task emits only its top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")


def _partition_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the rows and add the segment key ``_piece``.

    Range bounds come from a sample, so the result must be checkpointed before it is read twice.
    """
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_piece", _segment_key(group_cols, spark_partition_id())
    )


def _segment_key(group_cols: Sequence[str], range_id: Column) -> Column:
    """Build the (group, range) struct that identifies a segment."""
    return struct(*alias_columns(group=group_key(group_cols), range=range_id))


def _segment_offset_and_total(sum_col: str) -> tuple[Column, Column]:
    """Return window sums over a group's preceding segments and over all its segments. Expects one row per segment."""
    group_window = Window.partitionBy("_piece.group").orderBy("_piece.range")
    offset = F.sum(sum_col).over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.sum(sum_col).over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return coalesce(offset, lit(0)), total
