import numpy as np
import pytest
from rarecast.plans import evaluation
from tests.support import collect_sorted_tuples


def test_approximate_roc_auc_is_close_to_exact(spark, medium_dir):
    exact_rows = collect_sorted_tuples(evaluation.roc_auc(spark, medium_dir).dropna())
    for actual, expected in zip(
        collect_sorted_tuples(evaluation.roc_auc_approx(spark, medium_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual == pytest.approx(expected, abs=0.002)
