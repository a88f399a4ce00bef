"""Measures of association between columns, and between columns and a binary label.

Spark aggregates the data to one row per tested column. Only the p-values are computed on the driver.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from rarecast.functions.shapes import explode_records, alias_columns
from rarecast.functions.tails import chi_square_tail, student_two_sided_tail
from rarecast.functions.values import sum_squared_deviations
from rarecast.operators.cleaning import nullify_out_of_domain
from rarecast.operators.profiling import unpivot_numeric, unpivot_categorical
from rarecast.operators.stacking import add_missing_keys
from rarecast.runtime import create_small_dataframe
from rarecast.schema import Field

# Smaller p-values are clipped to this floor to avoid implying more precision than the tests have.
SMALLEST_P_VALUE = 1e-9


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of complete numeric columns; null if either is constant."""
    # Shift the data by its first row so the sums stay small, and are exactly 0 for a constant column.
    offsets = df.select(*columns).first() or [0] * len(columns)
    shifted_df = df.select(
        *[
            (col(name) - float(offset)).alias(name)
            for name, offset in zip(columns, offsets)
        ]
    )
    value = col("_value")
    exploded_df = shifted_df.select(
        "*",
        explode_records({"column_a": name, "_value": col(name)} for name in columns),
    )
    sums_df = exploded_df.groupBy("column_a").agg(
        *alias_columns(n_rows=count("*"), _sum=F.sum(value)),
        *[F.sum(value * col(name)).alias(name) for name in columns],
    )
    complete_df = add_missing_keys(sums_df, "column_a", columns).fillna(0, ["n_rows"])
    pairs_df = complete_df.unpivot(
        ["column_a", "n_rows", "_sum"], list(columns), "column_b", "_products"
    )

    def get_diagonal_value(partition_col: str, measure: Column) -> Column:
        return F.max(when(col("column_a") == col("column_b"), measure)).over(
            Window.partitionBy(partition_col)
        )

    mean_correction = try_divide(
        col("_sum") * get_diagonal_value("column_b", col("_sum")), "n_rows"
    )
    scatter = col("_scatter")
    sum_sq_a = get_diagonal_value("column_a", scatter)
    sum_sq_b = get_diagonal_value("column_b", scatter)
    clipped = greatest(lit(-1.0), least(lit(1.0), scatter / sqrt(sum_sq_a * sum_sq_b)))
    coefficient = when((sum_sq_a > 0) & (sum_sq_b > 0), clipped).alias("correlation")
    centred_df = pairs_df.withColumn("_scatter", col("_products") - mean_correction)
    return centred_df.select("column_a", "column_b", "n_rows", coefficient)


def _subgroup_counts(
    labelled_df: DataFrame, fields: Sequence[Field], label_col: str
) -> DataFrame:
    """Count rows and positives per in-domain value, with per-column totals in ``all_rows`` and ``all_positive``."""
    values_df = unpivot_categorical(
        nullify_out_of_domain(labelled_df, fields),
        [field.name for field in fields],
        [label_col],
    )
    counts_df = values_df.groupBy("column_name", "category").agg(
        *alias_columns(n_rows=count("*"), n_positive=F.sum(label_col))
    )
    column_window = Window.partitionBy("column_name")
    return counts_df.withColumns(
        {
            "all_rows": F.sum("n_rows").over(column_window),
            "all_positive": F.sum("n_positive").over(column_window),
        }
    )


def outcome_by_subgroup(
    labelled_df: DataFrame, fields: Sequence[Field], label_col: str
) -> DataFrame:
    """Compute the positive rate per in-domain value, and its relative risk against the field's other values."""
    rate = col("n_positive") / col("n_rows")
    complement_rate = try_divide(
        col("all_positive") - col("n_positive"), col("all_rows") - col("n_rows")
    )
    return (
        _subgroup_counts(labelled_df, fields, label_col)
        .withColumns({"rate": rate, "relative_risk": try_divide(rate, complement_rate)})
        .drop("all_rows", "all_positive")
    )


def chi_square_tests(
    labelled_df: DataFrame, fields: Sequence[Field], label_col: str
) -> DataFrame:
    """Test each field for independence from the label with Pearson's uncorrected chi-square, and add Cramer's V."""
    rate = col("all_positive") / col("all_rows")
    expected = col("n_rows") * rate
    # With a binary label, a value's two contingency table cells simplify to this single term.
    term = try_divide(F.pow(col("n_positive") - expected, 2), expected * (1 - rate))
    dof = greatest(count(term) - 1, lit(0)).cast("int")
    stats_df = (
        _subgroup_counts(labelled_df, fields, label_col)
        .groupBy("column_name")
        .agg(
            *alias_columns(
                n_rows=F.sum("n_rows"), chi_square=when(dof > 0, F.sum(term)), dof=dof
            )
        )
    )
    complete_df = add_missing_keys(
        stats_df, "column_name", [field.name for field in fields]
    ).fillna(0, ["n_rows", "dof"])
    cramers_v = sqrt(try_divide("chi_square", "n_rows"))
    return _with_p_values(complete_df, "chi_square", chi_square_tail).withColumn(
        "cramers_v", cramers_v
    )


def welch_tests(
    labelled_df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Run Welch's two-sided t-test on each column, comparing the mean of class 1 with the mean of class 0."""
    negative, positive = (
        when(col(label_col) == label, col("value")) for label in (0, 1)
    )
    n_0, n_1 = count(negative), count(positive)
    se_sq_0 = when(n_0 > 1, sum_squared_deviations(negative) / (n_0 - 1) / n_0)
    se_sq_1 = when(n_1 > 1, sum_squared_deviations(positive) / (n_1 - 1) / n_1)
    se_sq = se_sq_0 + se_sq_1
    agg_exprs = alias_columns(
        n_0=n_0,
        n_1=n_1,
        mean_0=avg(negative),
        mean_1=avg(positive),
        t_value=when(se_sq > 0, (avg(positive) - avg(negative)) / sqrt(se_sq)),
        dof=when(
            se_sq > 0,
            1
            / ((se_sq_0 / se_sq) ** 2 / (n_0 - 1) + (se_sq_1 / se_sq) ** 2 / (n_1 - 1)),
        ),
    )
    stats_df = (
        unpivot_numeric(labelled_df, columns, [label_col])
        .groupBy("column_name")
        .agg(*agg_exprs)
    )
    complete_df = add_missing_keys(stats_df, "column_name", columns).fillna(
        0, ["n_0", "n_1"]
    )
    return _with_p_values(complete_df, "t_value", student_two_sided_tail)


def _with_p_values(
    stats_df: DataFrame, statistic_col: str, p_value_fn: Callable[[float, float], float]
) -> DataFrame:
    rows = [
        (
            *row,
            (
                None
                if row[statistic_col] is None
                else max(p_value_fn(row[statistic_col], row["dof"]), SMALLEST_P_VALUE)
            ),
        )
        for row in stats_df.collect()
    ]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*stats_df.dtypes, ("p_value", "double")]
    )
    return create_small_dataframe(stats_df.sparkSession, rows, schema)
