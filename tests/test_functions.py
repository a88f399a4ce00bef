import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, corr, var_pop

from rarecast.functions.bins import count_edges_below
from rarecast.functions.draws import poisson_from_uniform, uniform
from rarecast.functions.risk import positive_score, risk_level
from rarecast.functions.tails import chi_square_tail, student_two_sided_tail
from rarecast.functions.values import parse_number
from rarecast.runtime import create_small_dataframe


def evaluate_expression(spark, column_fn, values, dtype):
    df = create_small_dataframe(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "3.": 3.0, "1.5E+2": 150.0}
    invalid_cases = [
        "",
        " ",
        "nan",
        "Infinity",
        "1e999",
        "27,5",
        "1f",
        "0x1p3",
        "\t1",
        "1\n",
        "１",
        "1 2",
        ".",
        None,
    ]
    assert evaluate_expression(
        spark, parse_number, [*valid_cases, *invalid_cases], "string"
    ) == [*valid_cases.values()] + [None] * len(invalid_cases)


def test_integers_must_be_whole_and_in_range(spark):
    texts = ["1.0", "1e1", "-0", "0.5", "2147483647", "2147483648", "1e999"]
    parsed = evaluate_expression(
        spark, lambda text: parse_number(text, "int"), texts, "string"
    )
    assert parsed == [1, 10, 0, None, 2147483647, None, None]


def test_risk_level_thresholds_are_exclusive(spark):
    levels = evaluate_expression(
        spark, risk_level, [0.5, 0.51, 0.8, 0.81, None, math.nan], "double"
    )
    assert levels == ["Low", "Medium", "Medium", "High", "Unknown", "Unknown"]


def test_positive_score_returns_second_element_if_finite(spark):
    probabilities = [
        [0.25, 0.75],
        [0.1, 0.2, 0.7],
        [1.0],
        [],
        None,
        [0.0, None],
        [0.0, math.nan],
        [0.0, math.inf],
    ]
    assert (
        evaluate_expression(spark, positive_score, probabilities, "array<double>")
        == [0.75, 0.2] + [None] * 6
    )


@pytest.mark.parametrize("n_edges", [0, 1, 2, 7, 8, 100])
def test_binary_search_counts_edges_strictly_below(spark, n_edges):
    edges = np.arange(n_edges) / 10
    values = np.arange(-2, 2 * n_edges + 2) / 20
    actual = evaluate_expression(
        spark, lambda value: count_edges_below(value, edges), values.tolist(), "double"
    )
    assert actual == np.searchsorted(edges, values).tolist()


@pytest.mark.parametrize("mean", [0, 0.01, 2, 23, 5000])
def test_poisson_draws_have_expected_mean_and_variance(spark, mean):
    n_rows = 50_000
    draw = poisson_from_uniform(uniform(42, "test", "id"), mean)
    actual_mean, actual_variance = (
        spark.range(n_rows).agg(avg(draw), var_pop(draw)).first()
    )
    assert actual_mean == pytest.approx(mean, abs=5 * math.sqrt(mean / n_rows))
    assert actual_variance == pytest.approx(
        mean, abs=5 * math.sqrt((mean + 2 * mean**2) / n_rows)
    )


def test_uniform_draws_are_uncorrelated_across_purposes_seeds_and_keys(spark):
    df = spark.range(40_000).withColumn("next", col("id") + 1)
    draw = uniform(1, "a", "id")
    other_draws = [
        uniform(1, "b", "id"),
        uniform(2, "a", "id"),
        uniform(1, "a", "next"),
    ]
    assert (
        max(map(abs, df.agg(*[corr(draw, other) for other in other_draws]).first()))
        < 0.025
    )


@settings(deadline=None, database=None)
@given(st.floats(0.01, 60), st.integers(1, 9))
def test_chi_square_tail_matches_numerical_integration(statistic, dof):
    sqrt_grid = np.linspace(math.sqrt(statistic), 20, 200_001)
    density = (
        2
        * sqrt_grid ** (dof - 1)
        * np.exp(-(sqrt_grid**2) / 2)
        / (2 ** (dof / 2) * math.gamma(dof / 2))
    )
    assert chi_square_tail(statistic, dof) == pytest.approx(
        np.trapezoid(density, sqrt_grid), rel=1e-6
    )


@settings(deadline=None, database=None)
@given(st.floats(-7, 7), st.sampled_from([1, 2, 3.5, 17.2, 400.9, 9e5, 2e6]))
def test_student_tail_matches_numerical_integration(t_value, dof):
    # With t = sqrt(dof) * tan(angle), the density is proportional to a power of cos(angle).
    def integrate_tail(start):
        angle = np.linspace(start, min(math.pi / 2, 15 / math.sqrt(dof)), 200_001)
        return np.trapezoid(np.cos(angle) ** (dof - 1), angle)

    expected = integrate_tail(
        math.atan(abs(t_value) / math.sqrt(dof))
    ) / integrate_tail(0)
    assert student_two_sided_tail(t_value, dof) == pytest.approx(expected, rel=1e-5)
