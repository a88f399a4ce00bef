"""Column profiling. Each profile reads all its columns in one scan and pre-aggregates before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rarecast.functions.shapes import explode_records
from rarecast.functions.values import is_finite
from rarecast.operators.cleaning import nullify_non_finite
from rarecast.operators.ordering import add_row_positions, add_running_totals
from rarecast.operators.stacking import add_missing_keys

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Sketch sizes: relative rank error is at most 1/5,000, and distinct count error is typically 0.6%.
RANK_ACCURACY = 5000
DISTINCT_SKETCH_BITS = 15


def profile_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's position, data type, and counts of present and missing values."""
    dtypes = dict(df.dtypes)
    counts = nullify_non_finite(df).agg(
        F.count("*").alias("_n"), *[F.count(name).alias(name) for name in columns]
    )
    column_stats = counts.select(
        explode_records(
            {
                "column_name": name,
                "column_no": column_no,
                "data_type": dtypes[name],
                "n_rows": col("_n"),
                "n_present": col(name),
            }
            for column_no, name in enumerate(columns, 1)
        )
    )
    n_missing = col("n_rows") - col("n_present")
    return column_stats.withColumns(
        {
            "n_missing": n_missing,
            "missing_percent": try_divide(100 * n_missing, "n_rows"),
        }
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to (``by``, ``column_name``, ``value``) rows, keeping only finite values."""
    numeric_df = df.select(*by, *[col(name).cast("double") for name in columns])
    return numeric_df.unpivot(list(by), list(columns), "column_name", "value").filter(
        is_finite(col("value"))
    )


def cumulative_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n``, ``mass`` (n * value) and their running and overall totals per column and ``value``.

    Used to compute exact quantiles, since ``percentile`` would hold all distinct values in one task.
    """
    counts = (
        unpivot_numeric(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    weighted_df = counts.withColumn("mass", col("value") * col("n"))
    return add_running_totals(weighted_df, ["column_name"], "value", ["n", "mass"])


def quartiles() -> list[Column]:
    """Return quartile aggregates over ``cumulative_value_counts``, interpolated at sorted position q(n - 1)."""

    def value_at(position: Column) -> Column:
        return F.min(when(col("running_n") > position, col("value")))

    def quantile(q: float) -> Column:
        position = (col("total_n") - 1) * q
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    return [quantile(q).alias(name) for name, q in QUARTILES.items()]


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact count, mean, sample standard deviation, min, max and quartiles."""
    mean = col("total_mass") / col("total_n")
    raw_sum_of_squares = F.sum(col("n") * F.pow(col("value") - mean, 2))
    sum_of_squares = when(F.count("*") > 1, raw_sum_of_squares).otherwise(0.0)
    summary = (
        cumulative_value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_values"),
            F.max(mean).alias("mean"),
            sqrt(try_divide(sum_of_squares, F.sum("n") - 1)).alias("std"),
            F.min("value").alias("min_value"),
            *quartiles(),
            F.max("value").alias("max_value"),
        )
    )
    return add_missing_keys(summary, "column_name", columns).fillna(0, ["n_values"])


def sketch_numeric(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the exact count, min and max, and approximate quartiles and distinct count, per column and group."""
    sketches = (
        unpivot_numeric(df, columns, by)
        .groupBy("column_name", *by)
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            percentile_approx("value", list(QUARTILES.values()), RANK_ACCURACY).alias(
                "quartiles"
            ),
            F.max("value").alias("max_value"),
            hll_sketch_agg(xxhash64("value"), DISTINCT_SKETCH_BITS).alias("seen"),
        )
    )
    return sketches.select(
        "column_name",
        *by,
        "n_values",
        "min_value",
        *[col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)],
        "max_value",
        hll_sketch_estimate("seen").alias("n_distinct"),
    )


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to string and unpivot them to (``by``, ``column_name``, ``category``) rows, dropping nulls."""
    string_df = df.select(*by, *[col(name).cast("string") for name in columns])
    return string_df.unpivot(list(by), list(columns), "column_name", "category").dropna(
        subset="category"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per column and value. Strings are compared exactly, and nulls are excluded."""
    return (
        unpivot_categorical(df, columns)
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_rows"))
    )


def value_proportions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with each value's relative frequency within its column as ``share``."""
    counts = value_counts(df, columns)
    column_totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("total"))
    proportion = (col("n_rows") / col("total")).alias("share")
    return counts.join(broadcast(column_totals), "column_name").select(
        *counts.columns, proportion
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count, and most frequent value with its count."""
    summary = (
        value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_values"),
            F.count("*").alias("n_distinct"),
            most_frequent(col("category"), col("n_rows")).alias("top_value"),
            F.max("n_rows").alias("top_count"),
        )
    )
    return add_missing_keys(summary, "column_name", columns).fillna(
        0, ["n_values", "n_distinct"]
    )


def first_seen_values(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Index each column's distinct values from 0, ordered by the minimum ``key`` of each value."""
    grouped = unpivot_categorical(df, columns, [key]).groupBy("column_name", "category")
    indexed_df = add_row_positions(
        grouped.agg(F.min(key).alias("first_id")), ["column_name"], ["first_id"]
    )
    return indexed_df.select(
        "column_name",
        "category",
        col("position").cast("int").alias("value_no"),
        "first_id",
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return the row count, percentage, minority flag and integer imbalance ratio for classes 0 and 1."""
    sizes = df.agg(
        *[count_if(col(label) == value).alias(f"n_{value}") for value in (0, 1)]
    )
    n_negative = col("n_0")
    n_positive = col("n_1")
    ratio = expr("greatest(n_0, n_1) div nullif(least(n_0, n_1), 0)")
    return sizes.select(
        explode_records(
            {
                label: value,
                "n_rows": size,
                "class_percent": try_divide(100 * size, n_negative + n_positive),
                "is_minority": is_minority,
                "imbalance_ratio": ratio,
            }
            for value, size, is_minority in (
                (0, n_negative, n_negative < n_positive),
                (1, n_positive, n_positive <= n_negative),
            )
        )
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by the lowest value."""
    return F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value.alias("value")))
    )["value"]
