import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql.functions import col

from rarecast.operators import association
from rarecast.operators.cleaning import filter_in_domain, encode_categories
from rarecast.plans import inputs, research
from rarecast.runtime import create_small_dataframe
from rarecast.schema import GENDER, GROUPING_FIELDS
from tests.support import make_patient, table, collect_sorted_tuples


def test_chi_square_tests_match_spark_ml(spark, small_dir):
    results_by_column = {
        row.column_name: row
        for row in research.association_tests(spark, small_dir).collect()
    }
    for field in GROUPING_FIELDS:
        encoded_df = encode_categories(
            filter_in_domain(inputs.read_labelled_patients(spark, small_dir), [field]),
            [field],
        )
        vectors_df = VectorAssembler(
            inputCols=[field.name], outputCol="features"
        ).transform(encoded_df)
        expected, row = (
            ChiSquareTest.test(vectors_df, "features", "stroke", flatten=True).first(),
            results_by_column[field.name],
        )
        assert (row.chi_square, row.dof) == pytest.approx(
            (expected.statistic, expected.degreesOfFreedom)
        )
        assert row.p_value == pytest.approx(max(expected.pValue, 1e-9))
        assert row.cramers_v == pytest.approx(
            math.sqrt(expected.statistic / encoded_df.count())
        )


@pytest.mark.parametrize(
    "people", [[], [("Male", 0), ("Male", 1)], [("Male", 1), ("Female", 1)]]
)
def test_chi_square_requires_two_categories_and_two_classes(spark, people):
    patients_df = table(
        spark,
        "patients",
        [make_patient(1, gender=gender, stroke=label) for gender, label in people],
    )
    result_df = association.chi_square_tests(patients_df, [GENDER], "stroke")
    assert collect_sorted_tuples(result_df) == [
        ("gender", len(people), None, 0, None, None)
    ]


def test_welch_tests_match_reference_formula(spark, small_dir):
    patients_pdf = inputs.read_patients(spark, small_dir).toPandas()
    for row in research.mean_difference_tests(spark, small_dir).collect():
        valid_pdf = patients_pdf[
            patients_pdf[row.column_name].between(
                0, 120 if row.column_name == "age" else 1e308
            )
        ]
        samples = [
            valid_pdf[row.column_name][valid_pdf.stroke == label] for label in (0, 1)
        ]
        sizes = np.array([len(sample) for sample in samples])
        squared_sems = np.array([sample.sem() ** 2 for sample in samples])
        t_value = (samples[1].mean() - samples[0].mean()) / math.sqrt(
            squared_sems.sum()
        )
        dof = squared_sems.sum() ** 2 / (squared_sems**2 / (sizes - 1)).sum()
        assert (row.n_0, row.n_1, row.t_value, row.dof) == pytest.approx(
            (*sizes, t_value, dof)
        )


def test_welch_tests_handle_known_and_undefined_cases(spark):
    rows = [
        (0, 0.0, 1.0, 1.0, None),
        (0, 2.0, 1.0, 2.0, None),
        (1, 2.0, 3.0, 5.0, None),
        (1, 4.0, 3.0, None, None),
    ]
    df = create_small_dataframe(
        spark, rows, "label int, known double, flat double, lone double, void double"
    )
    zero_variance, known, single_value, all_null = collect_sorted_tuples(
        association.welch_tests(df, df.columns[1:], "label")
    )
    # With two degrees of freedom, the two-sided p-value is 1 - t / sqrt(2 + t²).
    assert known[5:] == pytest.approx((math.sqrt(2), 2, 1 - math.sqrt(0.5)))
    assert zero_variance[5:] == single_value[5:] == (None, None, None)
    assert all_null == ("void", 0, 0, *[None] * 5)


def test_welch_statistic_is_null_for_constant_classes_across_partitions(spark):
    constant_cols = {f"x{i}": col("id") % 2 + (27 + i / 10) for i in range(10)}
    df = spark.range(0, 686, numPartitions=7).withColumns(
        {"label": col("id") % 2, **constant_cols}
    )
    assert {
        row.t_value
        for row in association.welch_tests(df, list(constant_cols), "label").collect()
    } == {None}


def test_correlations_are_stable_with_large_offset_and_null_for_constant_column(spark):
    df = create_small_dataframe(
        spark,
        [(1e9 + step, -3.0 * step, 0.1) for step in range(50)],
        "a double, b double, c double",
    )
    actual = {
        row[:2]: row.correlation
        for row in association.correlation_matrix(df, df.columns).collect()
    }
    assert (actual["a", "a"], actual["a", "b"], actual["b", "a"]) == pytest.approx(
        (1, -1, -1)
    )
    assert actual["a", "c"] is None and actual["c", "c"] is None
    assert {
        row[2:]
        for row in association.correlation_matrix(df.limit(0), df.columns).collect()
    } == {(0, None)}
