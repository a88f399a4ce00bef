import math
from itertools import combinations

import pandas as pd
import pytest

from rarecast.models import shapley, surrogate
from rarecast.models.boosted import BoostedModel, Node, FeatureSlot
from rarecast.operators.cleaning import filter_in_domain
from rarecast.plans import explanation, inputs
from rarecast.schema import GROUPING_FIELDS, INPUTS
from tests.support import make_patient, table, collect_sorted_tuples

SLOTS = (FeatureSlot("age", None, 10.0), FeatureSlot("smoking_status", "smokes", 0.5))


def make_stump(tree_id, slot, threshold, left_value, right_value):
    leaves = [
        Node(tree_id, node_id, None, None, None, None, value, None, 50)
        for node_id, value in ((1, left_value), (2, right_value))
    ]
    return Node(tree_id, 0, slot, threshold, 1, 2, None, 0.1, 100), *leaves


TWO_STUMP_MODEL = BoostedModel(
    1,
    25.0,
    SLOTS,
    (1.0, 1.0),
    (*make_stump(0, 0, 7.0, 0.0, 0.1), *make_stump(1, 1, 1.0, 0.0, -0.02)),
)
SINGLE_LEAF_MODEL = BoostedModel(
    1, 25.0, SLOTS, (2.0,), (Node(0, 0, None, None, None, None, 0.25, None, 9),)
)


def compute_coalition_value(model, patient, coalition):
    def compute_expected_value(node):
        if node.slot is None:
            return node.leaf_value
        (feature, category, std), (left, right) = model.slots[
            node.slot
        ], model.children(node)
        if feature not in coalition:
            return (
                left.n_rows * compute_expected_value(left)
                + right.n_rows * compute_expected_value(right)
            ) / (left.n_rows + right.n_rows)
        value = patient[feature] if category is None else patient[feature] == category
        return compute_expected_value(left if value / std <= node.threshold else right)

    return sum(
        weight * compute_expected_value(model.root(tree_id))
        for tree_id, weight in enumerate(model.tree_weights)
    )


def test_shapley_values_match_sum_over_all_coalitions(spark, saved_model):
    patients = [
        make_patient(1, age=79.0, hypertension=1),
        make_patient(2, gender=None, work_type="Apprentice", bmi=None),
    ]
    rows = shapley.compute_contributions(
        saved_model,
        table(spark, "patients", [*patients, make_patient(3, age=math.nan)]),
    ).collect()
    assert len(rows) == 2 * len(INPUTS)
    coalitions = [
        frozenset(coalition)
        for size in range(len(INPUTS) + 1)
        for coalition in combinations(INPUTS, size)
    ]
    for patient in patients:
        imputed_patient = {**patient, "bmi": patient["bmi"] or saved_model.bmi_fill}
        coalition_values = {
            coalition: compute_coalition_value(saved_model, imputed_patient, coalition)
            for coalition in coalitions
        }
        for row in (row for row in rows if row.id == patient["id"]):
            coalitions_without_feature = [
                coalition for coalition in coalitions if row.feature not in coalition
            ]
            weighted_gains = [
                (
                    coalition_values[coalition | {row.feature}]
                    - coalition_values[coalition]
                )
                / math.comb(9, len(coalition))
                for coalition in coalitions_without_feature
            ]
            assert row.contribution == pytest.approx(
                sum(weighted_gains) / 10, abs=1e-12
            )
            assert row.base_margin == pytest.approx(
                coalition_values[frozenset()], abs=1e-12
            )


def test_contributions_sum_to_margin_and_match_gender_summary(
    spark, medium_dir, saved_model
):
    screenings_df = inputs.read_screenings(spark, medium_dir)
    scored_pdf = (
        saved_model.predict(screenings_df)
        .dropna(subset="margin")
        .toPandas()
        .set_index("id")
    )
    shapley_pdf = explanation.shapley_contributions(spark, medium_dir).toPandas()
    totals = shapley_pdf.groupby("id").contribution.sum() + shapley_pdf.base_margin[0]
    assert totals.to_dict() == pytest.approx(scored_pdf.margin.to_dict(), abs=1e-12)

    means = (
        shapley_pdf.contribution.abs()
        .groupby([shapley_pdf.id.map(scored_pdf.gender), shapley_pdf.feature])
        .mean()
    )
    summary = explanation.shapley_summary_by_gender(spark, medium_dir).collect()
    assert {row.gender for row in summary} == {"Male", "Female", "Other"}
    for row in summary:
        gender_means = means[row.gender]
        assert row.n_rows == (scored_pdf.gender == row.gender).sum()
        assert row.mean_abs_contribution == pytest.approx(gender_means[row.feature])
        assert row.feature_rank == (gender_means >= gender_means[row.feature]).sum()


def test_scores_and_explains_model_with_1000_trees(spark):
    nodes = [
        node
        for tree_id in range(1000)
        for node in make_stump(tree_id, 0, tree_id / 100, 0.0, 1.0)
    ]
    model = BoostedModel(1, 25.0, SLOTS, (0.5,) * 1000, tuple(nodes))
    patients_df = table(spark, "patients", [make_patient(1)])
    assert model.predict(patients_df).first().margin == 250
    assert shapley.compute_contributions(model, patients_df).first().base_margin == 250


def test_surrogate_recovers_nearly_additive_model(spark):
    population_df = table(
        spark,
        "patients",
        [make_patient(i, age=20.0 + i, bmi=20.0 + i) for i in range(30)],
    )
    patients_df = table(
        spark,
        "patients",
        [
            make_patient(1, age=80.0, smoking_status="smokes"),
            make_patient(2),
            make_patient(3, age=None),
        ],
    )
    rows = {
        (row.id, row.feature): row
        for row in surrogate.explain_predictions(
            TWO_STUMP_MODEL, patients_df, population_df
        ).collect()
    }
    assert len(rows) == 2 * len(INPUTS)
    # Near a margin of 0, the risk changes by half as much as the margin.
    expected = dict.fromkeys(rows, 0.0) | {
        (1, "age"): 0.05,
        (1, "smoking_status"): -0.01,
    }
    assert {key: row.weight for key, row in rows.items()} == pytest.approx(
        expected, abs=2e-4
    )
    assert (rows[1, "age"].feature_rank, rows[1, "smoking_status"].feature_rank) == (
        1,
        2,
    )
    for row in rows.values():
        assert row.fidelity > 0.999 and row.surrogate_risk == pytest.approx(
            row.risk, abs=1e-4
        )


def test_patients_with_identical_split_decisions_share_perturbed_samples(
    spark, monkeypatch
):
    population_df = table(
        spark,
        "patients",
        [make_patient(i, age=55.0 + i, bmi=20.0 + i) for i in range(30)],
    )
    scored_row_counts = []
    original_score = BoostedModel.score

    def count_and_score(model, samples_df):
        scored_row_counts.append(samples_df.count())
        return original_score(model, samples_df)

    def collect_age_explanations(ages):
        patients_df = table(
            spark,
            "patients",
            [make_patient(i, age=age, bmi=20 + i / 9) for i, age in enumerate(ages)],
        )
        explanations_df = surrogate.explain_predictions(
            TWO_STUMP_MODEL, patients_df, population_df
        ).where("feature = 'age'")
        return [row[1:] for row in collect_sorted_tuples(explanations_df)]

    monkeypatch.setattr(BoostedModel, "score", count_and_score)
    younger, older = collect_age_explanations([30.0, 80.0])
    assert (
        younger != older
        and collect_age_explanations([60 + i / 10 for i in range(200)])
        == [younger] * 101 + [older] * 99
    )
    assert scored_row_counts[1] == scored_row_counts[0]


def test_background_sample_weights_match_population_category_proportions(
    spark, medium_dir
):
    population_df = inputs.read_patients(spark, medium_dir)
    background, weights = surrogate.sample_background(population_df)
    for field in GROUPING_FIELDS:
        expected = (
            filter_in_domain(population_df, [field])
            .toPandas()[field.name]
            .value_counts(normalize=True)
        )
        assert pd.Series(weights).groupby(
            background[field.name]
        ).sum().to_dict() == pytest.approx(expected.to_dict())


def test_saved_model_surrogates_are_faithful_and_correlate_with_shapley_values(
    spark, small_dir
):
    explanations_df = explanation.local_surrogate_explanations(spark, small_dir)
    joined_pdf = explanations_df.join(
        explanation.shapley_contributions(spark, small_dir), ["id", "feature"], "full"
    ).toPandas()
    assert joined_pdf.notna().all().all()
    assert (
        joined_pdf.fidelity.median() > 0.3
        and joined_pdf.surrogate_risk.corr(joined_pdf.risk) > 0.9
    )
    assert joined_pdf.weight.corr(joined_pdf.contribution) > 0.7
