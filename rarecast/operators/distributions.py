"""Statistics for box plots, density curves and histograms.

Broadcast tables have one row per column, or per column and class. Labels must be 0 or 1.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    rint,
    sequence,
    sqrt,
    try_divide,
    when,
)

from rarecast.functions.bins import equal_width_bin, equal_width_edge
from rarecast.functions.shapes import group_key, alias_columns
from rarecast.functions.values import is_finite, sum_squared_deviations
from rarecast.operators.lookup import join_lookup
from rarecast.operators.profiling import (
    unpivot_numeric,
    quartiles,
    cumulative_value_counts,
)
from rarecast.runtime import checkpoint

WHISKER_IQR_MULTIPLIER = 1.5

# A value within this tolerance of a computed outlier fence or bin edge is treated as equal to it.
MEASURE_TOLERANCE = 1e-9
SCORE_TOLERANCE = 1e-13

# KDE bins are this many times narrower than the bandwidth, so binning has no visible effect on the curve.
BINS_PER_BANDWIDTH = 128
GRID_MARGIN_BANDWIDTHS = 3


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers (the extremes within the Tukey fences) and outlier counts per column."""
    counts_df = cumulative_value_counts(df, columns)
    quartiles_df = counts_df.groupBy("column_name").agg(*quartiles())
    value = col("value")
    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_low_outlier = value < col("q1") - fence_offset - MEASURE_TOLERANCE
    is_high_outlier = value > col("q3") + fence_offset + MEASURE_TOLERANCE
    inlier_value = when(~is_low_outlier & ~is_high_outlier, value)
    return (
        counts_df.join(broadcast(quartiles_df), "column_name")
        .groupBy(*quartiles_df.columns)
        .agg(
            F.min(inlier_value).alias("low_whisker"),
            F.max(inlier_value).alias("high_whisker"),
            F.sum(when(is_low_outlier, col("n")).otherwise(0)).alias("n_low_outliers"),
            F.sum(when(is_high_outlier, col("n")).otherwise(0)).alias(
                "n_high_outliers"
            ),
        )
    )


def density_by_class(
    df: DataFrame, columns: Sequence[str], label_col: str, n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian KDE per column and class on a shared grid, weighted by class proportion and stacked.

    Bandwidths follow Scott's rule. Values are pre-aggregated into narrow bins, so the kernel is evaluated per
    bin and grid point, not per row and grid point. Classes with no variance are omitted.
    """
    values_df = unpivot_numeric(df, columns, [label_col])
    kde_params_df = checkpoint(_compute_kde_params(values_df, label_col, n_points))
    bandwidth = col("bandwidth")
    binned_df = (
        values_df.join(broadcast(kde_params_df), ["column_name", label_col])
        .groupBy(
            *kde_params_df.columns, rint(col("value") / bandwidth * BINS_PER_BANDWIDTH)
        )
        .agg(count("*").alias("n"), avg("value").alias("centre"))
    )
    grid_df = binned_df.withColumn(
        "point_no", explode(sequence(lit(0), lit(n_points - 1)))
    )
    x = col("start") + col("point_no") * col("step")
    distance = (x - col("centre")) / bandwidth
    contribution = (
        col("n")
        * exp(distance * distance / -2)
        / (col("n_all") * bandwidth * math.sqrt(math.tau))
    )
    densities_df = grid_df.groupBy("column_name", label_col, "point_no").agg(
        *alias_columns(x=F.max(x), density=F.sum(contribution))
    )
    stacking_window = Window.partitionBy("column_name", "point_no").orderBy(
        desc(label_col)
    )
    return densities_df.withColumn("stacked", F.sum("density").over(stacking_window))


def _compute_kde_params(
    values_df: DataFrame, label_col: str, n_points: int
) -> DataFrame:
    """Return one row per column and class, with the class bandwidth and the column's grid and total row count."""
    moments_df = values_df.groupBy("column_name", label_col).agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        sum_squared_deviations(col("value")).alias("squares"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )

    def scott_bandwidth(sum_sq: Column, n: Column) -> Column:
        return sqrt(try_divide(sum_sq, n - 1)) * F.pow(n, -0.2)

    column_window = Window.partitionBy("column_name")
    n = col("n")
    n_all = F.sum("n").over(column_window)
    centred_df = moments_df.withColumn(
        "offset", col("mean") - F.sum(n * col("mean")).over(column_window) / n_all
    )
    total_sum_sq = F.sum(col("squares") + n * F.pow("offset", 2)).over(column_window)
    margin = GRID_MARGIN_BANDWIDTHS * scott_bandwidth(total_sum_sq, n_all)
    start = F.min("low").over(column_window) - margin
    end = F.max("high").over(column_window) + margin
    bandwidth = scott_bandwidth(col("squares"), n)
    param_cols = alias_columns(
        bandwidth=bandwidth,
        n_all=n_all,
        start=start,
        step=(end - start) / (n_points - 1),
    )
    return centred_df.select("column_name", label_col, *param_cols).filter(
        col("bandwidth") > 0
    )


def histogram_by_class(
    df: DataFrame, columns: Sequence[str], label_col: str, n_bins: int = 10
) -> DataFrame:
    """Compute the row count, min, max and proportion of the bin for each column, equal-width bin and class."""
    values_df = unpivot_numeric(df, columns, [label_col])
    bounds_df = values_df.groupBy("column_name").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    bin_no = equal_width_bin(
        col("value"), col("low"), col("high"), n_bins, MEASURE_TOLERANCE
    )
    counts_df = (
        values_df.join(broadcast(bounds_df), "column_name")
        .groupBy("column_name", bin_no.alias("bin_no"), label_col)
        .agg(
            *alias_columns(
                n_rows=count("*"), min_value=F.min("value"), max_value=F.max("value")
            )
        )
    )
    bin_total = F.sum("n_rows").over(Window.partitionBy("column_name", "bin_no"))
    return counts_df.withColumn("class_share", col("n_rows") / bin_total)


def histogram(
    df: DataFrame, column: str, group_cols: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Count rows in right-closed, equal-width bins over each group's observed range, including empty bins."""
    values_df = df.filter(is_finite(col(column))).select(
        *alias_columns(group=group_key(group_cols), value=col(column))
    )

    def pad_bound(bound: Column, direction: int) -> Column:
        """Pad a zero-width range by 0.1% on each side."""
        margin = 0.001 * when(bound == 0, 1.0).otherwise(F.abs(bound))
        return when(
            F.min("value") == F.max("value"), bound + direction * margin
        ).otherwise(bound)

    bound_exprs = alias_columns(
        low=pad_bound(F.min("value"), -1), high=pad_bound(F.max("value"), 1)
    )
    bounds_df = checkpoint(values_df.groupBy("group").agg(*bound_exprs))
    low = col("low")
    high = col("high")
    bin_no = col("bin_no")
    assigned_bin = equal_width_bin(col("value"), low, high, n_bins, SCORE_TOLERANCE)
    if group_cols:
        with_bounds_df = join_lookup(values_df, bounds_df, ["group"])
    else:
        with_bounds_df = values_df.withColumns(
            {name: bounds_df.select(name).scalar() for name in ("low", "high")}
        )
    binned_df = with_bounds_df.select(
        *bounds_df.columns, *alias_columns(bin_no=assigned_bin, count=1)
    )
    all_bins = explode(sequence(lit(0), lit(n_bins - 1))).alias("bin_no")
    zero_counts_df = bounds_df.select("*", all_bins, lit(0).alias("count"))
    counts_df = (
        binned_df.unionByName(zero_counts_df)
        .groupBy(*bounds_df.columns, bin_no)
        .agg(F.sum("count").alias("n_rows"))
    )
    return counts_df.select(
        *[col("group")[name].alias(name) for name in group_cols],
        bin_no,
        equal_width_edge(low, high, bin_no, n_bins).alias("low_edge"),
        equal_width_edge(low, high, bin_no + 1, n_bins).alias("high_edge"),
        "n_rows",
    )
