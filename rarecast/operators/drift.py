"""Measure per-feature drift between groups of rows and a baseline population."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from rarecast.functions.bins import count_edges_below
from rarecast.functions.shapes import explode_records, nested_literal
from rarecast.functions.values import category_code
from rarecast.functions.vectors import total
from rarecast.operators.ordering import add_running_totals
from rarecast.schema import Field

N_MEASURE_BINS = 10


def compute_psi(
    df: DataFrame,
    baseline_df: DataFrame,
    fields: Sequence[Field],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute ``n_rows`` and the population stability index ``psi`` per group and ``feature``.

    All values must be in domain. Categorical and binary fields get one bin per domain value, and continuous fields
    are binned at the baseline's deciles. Adding 0.5 to every bin count keeps the terms of empty bins finite.
    An empty baseline yields no rows.
    """
    bin_edges = _compute_deciles(
        baseline_df, [field.name for field in fields if field.dtype == "double"]
    )
    expected_counts = {
        row.feature: row.counts
        for row in _bin_counts(baseline_df, fields, bin_edges, []).collect()
    }
    observed_df = _bin_counts(df, fields, bin_edges, group_cols).filter(
        lit(bool(expected_counts))
    )
    counts = col("counts")
    baseline_counts = nested_literal(expected_counts, "map<string, array<bigint>>")[
        col("feature")
    ]
    terms = zip_with(
        _smoothed_proportions(counts),
        _smoothed_proportions(baseline_counts),
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    return observed_df.select(
        *group_cols,
        "feature",
        total(counts).cast("bigint").alias("n_rows"),
        total(terms).alias("psi")
    )


def _compute_deciles(df: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Return exact deciles per column. Decile j is the smallest value whose cumulative proportion reaches j/10."""
    values_df = df.select(
        explode_records({"feature": name, "value": col(name)} for name in columns)
    )
    cumulative_df = add_running_totals(
        values_df.groupBy("feature", "value").count(), ["feature"], "value", ["count"]
    )
    scaled_rank = col("running_count") * N_MEASURE_BINS
    threshold = col("tenth") * col("total_count")
    candidates_df = cumulative_df.withColumn(
        "tenth", explode(sequence(lit(1), lit(N_MEASURE_BINS - 1)))
    )
    decile_rows = candidates_df.filter(
        (scaled_rank - col("count") * N_MEASURE_BINS < threshold)
        & (threshold <= scaled_rank)
    ).collect()
    return {
        name: sorted(row.value for row in decile_rows if row.feature == name)
        for name in columns
    }


def _bin_counts(
    df: DataFrame,
    fields: Sequence[Field],
    bin_edges: dict[str, list[float]],
    group_cols: Sequence[str],
) -> DataFrame:
    """Return an array of bin ``counts`` per group and ``feature``, including empty bins."""

    def bin_field(field: Field) -> dict:
        if field.name in bin_edges:
            bin_no = count_edges_below(col(field.name), bin_edges[field.name])
            n_bins = N_MEASURE_BINS
        else:
            bin_no, n_bins = (
                (category_code(field), len(field.categories))
                if field.is_text
                else (col(field.name), 2)
            )
        return {"feature": field.name, "n_bins": n_bins, "bin_no": bin_no}

    counts_df = (
        df.select(*group_cols, explode_records(map(bin_field, fields)))
        .groupBy(*group_cols, "feature", "n_bins", "bin_no")
        .count()
    )
    count_map = map_from_entries(collect_list(struct("bin_no", "count"))).alias(
        "filled"
    )
    all_bins = sequence(lit(0), col("n_bins") - 1)
    counts = transform(
        all_bins, lambda bin_no: coalesce(try_element_at("filled", bin_no), lit(0))
    )
    return (
        counts_df.groupBy(*group_cols, "feature", "n_bins")
        .agg(count_map)
        .select(*group_cols, "feature", counts.alias("counts"))
    )


def _smoothed_proportions(counts: Column) -> Column:
    return transform(
        counts, lambda count: (count + 0.5) / (total(counts) + size(counts) / 2)
    )
