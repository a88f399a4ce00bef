import math

import numpy as np
import pandas as pd
import pytest

from rarecast.operators import distributions, profiling
from rarecast.plans import inputs
from rarecast.plans import profiling as queries
from rarecast.runtime import create_small_dataframe
from rarecast.schema import CONTINUOUS_INPUTS
from tests.support import collect_sorted_tuples


def numbers(spark, values):
    return create_small_dataframe(spark, [(value,) for value in values], "x double")


def test_quartiles_interpolate_and_ignore_missing_values(spark):
    (row,) = profiling.describe_numeric(
        numbers(spark, [4.0, 1.0, None, 3.0, math.nan, 2.0, math.inf]), ["x"]
    ).collect()
    assert row[1:] == pytest.approx((4, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4))


def test_std_is_zero_for_constant_column_and_null_for_single_value(spark):
    assert profiling.describe_numeric(numbers(spark, [0.1] * 3), ["x"]).first().std == 0
    assert profiling.describe_numeric(numbers(spark, [0.1]), ["x"]).first().std is None


def test_profiling_handles_empty_input(spark):
    empty_df = create_small_dataframe(spark, [], "x double, word string, label int")
    assert collect_sorted_tuples(profiling.describe_numeric(empty_df, ["x"])) == [
        ("x", 0, *[None] * 7)
    ]
    assert collect_sorted_tuples(
        profiling.describe_categorical(empty_df, ["word"])
    ) == [("word", 0, 0, None, None)]
    assert collect_sorted_tuples(profiling.profile_missing_values(empty_df, ["x"])) == [
        ("x", 1, "double", 0, 0, 0, None)
    ]
    assert collect_sorted_tuples(profiling.class_balance(empty_df, "label")) == [
        (0, 0, None, False, None),
        (1, 0, None, True, None),
    ]
    assert distributions.box_stats(empty_df, ["x"]).isEmpty()
    assert distributions.density_by_class(empty_df, ["x"], "label").isEmpty()
    assert distributions.histogram(empty_df, "x").isEmpty()


def test_histogram_bins_are_right_closed(spark):
    bins = (
        distributions.histogram(numbers(spark, [0.0, 0.1, 0.5, 1.0, None]), "x")
        .orderBy("bin_no")
        .collect()
    )
    assert [row.n_rows for row in bins] == [2, 0, 0, 0, 1, 0, 0, 0, 0, 1]


@pytest.mark.parametrize(
    ("value", "low", "high"), [(0.0, -0.001, 0.001), (-2.0, -2.002, -1.998)]
)
def test_histogram_widens_range_for_constant_column(spark, value, low, high):
    bins = (
        distributions.histogram(numbers(spark, [value] * 3), "x")
        .orderBy("bin_no")
        .collect()
    )
    assert (bins[0].low_edge, bins[-1].high_edge, bins[4].n_rows) == pytest.approx(
        (low, high, 3)
    )


def test_densities_match_exact_kde(spark, medium_dir):
    patients_pdf = (
        inputs.read_complete_patients(spark, medium_dir)
        .where("stroke IN (0, 1)")
        .toPandas()
    )
    curves_pdf = (
        queries.density_by_class(spark, medium_dir).toPandas().sort_values("point_no")
    )
    assert len(curves_pdf) == len(CONTINUOUS_INPUTS) * 2 * 200

    def compute_bandwidth(values):
        return values.std() * len(values) ** -0.2

    for (column, label), curve_pdf in curves_pdf.groupby(["column_name", "stroke"]):
        all_values = patients_pdf[column]
        class_values = patients_pdf[column][patients_pdf.stroke == label]
        grid = np.linspace(
            all_values.min() - 3 * compute_bandwidth(all_values),
            all_values.max() + 3 * compute_bandwidth(all_values),
            200,
        )
        kernels = np.exp(
            -(
                (
                    (grid[:, None] - class_values.to_numpy())
                    / compute_bandwidth(class_values)
                )
                ** 2
            )
            / 2
        )
        exact_density = kernels.sum(axis=1) / (
            len(all_values) * compute_bandwidth(class_values) * math.sqrt(2 * math.pi)
        )
        np.testing.assert_allclose(curve_pdf.x, grid, atol=1e-9)
        np.testing.assert_allclose(
            curve_pdf.density, exact_density, atol=1e-4 * exact_density.max()
        )
        stacked_curves_pdf = curves_pdf[
            (curves_pdf.column_name == column) & (curves_pdf.stroke >= label)
        ]
        np.testing.assert_allclose(
            curve_pdf.stacked, stacked_curves_pdf.groupby("point_no").density.sum()
        )


def test_zero_variance_class_has_no_density_curve(spark):
    df = create_small_dataframe(
        spark, [(1.0, 0), (2.0, 0), (5.0, 1), (5.0, 1)], "x_value double, label int"
    )
    curves_pdf = distributions.density_by_class(df, ["x_value"], "label").toPandas()
    assert set(curves_pdf.label) == {0} and curves_pdf.x.max() > 5
    pd.testing.assert_series_equal(
        curves_pdf.stacked, curves_pdf.density, check_names=False
    )


def test_approximate_quartiles_and_distinct_counts_are_close_to_exact(
    spark, medium_dir
):
    patients_pdf = inputs.read_patients(spark, medium_dir).toPandas()
    approx_stats = queries.describe_numeric_approx(spark, medium_dir).collect()
    assert len(approx_stats) == 2 * len(CONTINUOUS_INPUTS)
    for row in approx_stats:
        values = patients_pdf[row.column_name][patients_pdf.stroke == row.stroke]
        values = values[np.isfinite(values)]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.03)
        for name, quantile in profiling.QUARTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values > row[name]).sum() <= (1.001 - quantile) * len(values) + 1
