from pathlib import Path

import pandas as pd
import pytest

from rarecast import cli
from rarecast.jobs import experiments, ingest, scoring, training
from rarecast.plans import inputs
from rarecast.plans import training as queries
from rarecast.schema import INPUTS, NUMERIC_INPUTS
from rarecast.sources.sinks import read_output
from rarecast.sources.tables import table_path
from tests.support import (
    compute_pairwise_auc,
    make_patient,
    read_rows,
    table,
    collect_sorted_tuples,
)

FAST_TRAINING_PARAMS = {"n_trees": 2, "max_depth": 2}


def read_csv_folder(folder):
    return pd.concat(
        pd.read_csv(path) for path in sorted(max(folder.iterdir()).glob("*.csv"))
    )


@pytest.fixture(scope="module")
def delivery(small_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("deliveries") / "all.csv"
    path.write_text(
        "\n".join(row["line"] for row in read_rows(small_dir, "patient_csv")),
        encoding="utf-8",
    )
    return str(path)


def test_training_job_detects_minority_class_on_held_out_ids(spark, medium_dir):
    scored_pdf = queries.train_job(spark, medium_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf.subset == "test"]
    assert scored_pdf.groupby("id").subset.nunique().max() == 1 and len(test_pdf) / len(
        scored_pdf
    ) == pytest.approx(0.2, abs=0.02)
    assert test_pdf.prediction[test_pdf.stroke == 1].mean() > 0.5
    assert (
        compute_pairwise_auc(test_pdf.risk, test_pdf.stroke)
        > compute_pairwise_auc(test_pdf.age, test_pdf.stroke) - 0.04
    )


def test_training_writes_consistent_predictions_importances_and_metrics(
    spark, small_dir, tmp_path
):
    training.train(
        inputs.read_patients(spark, small_dir), str(tmp_path), **FAST_TRAINING_PARAMS
    )
    predictions_pdf = read_csv_folder(tmp_path / "predictions")
    importances_pdf = read_csv_folder(tmp_path / "importances")
    assert list(predictions_pdf) == [
        *NUMERIC_INPUTS,
        "prediction",
        "probability",
        "stroke",
    ]
    assert list(read_csv_folder(tmp_path / "outcomes")) == [
        "stroke",
        "prediction",
        "probability",
    ]
    assert (
        set(importances_pdf.Feature) == set(INPUTS)
        and importances_pdf.Importance.is_monotonic_decreasing
    )
    assert importances_pdf.Importance.sum() == pytest.approx(1)
    (metrics,) = read_output(spark, str(tmp_path / "metrics")).collect()
    assert metrics.auc == pytest.approx(
        compute_pairwise_auc(predictions_pdf.probability, predictions_pdf.stroke)
    )
    assert metrics.recall == pytest.approx(
        predictions_pdf.prediction[predictions_pdf.stroke == 1].mean()
    )


def test_failed_run_is_marked_incomplete_and_rerun_completes(spark, delivery, tmp_path):
    single_class_path = tmp_path / "one_class.csv"
    output_dir = str(tmp_path / "not" / "there" / "yet")
    # Synthetic test records.
    single_class_path.write_text(
        "\n".join(
            f"{patient_id},Male,50,0,0,Yes,Private,Urban,90,27,smokes,0"
            for patient_id in range(20)
        )
    )
    with pytest.raises(ValueError, match="Both classes"):
        training.run_all(
            spark,
            str(single_class_path),
            output_dir,
            ingest.AS_DELIVERIES,
            **FAST_TRAINING_PARAMS,
        )
    assert read_output(spark, f"{output_dir}/status").first().status == "incomplete"

    ranking = (
        training.run_all(spark, delivery, output_dir, **FAST_TRAINING_PARAMS)
        .orderBy("importance_rank")
        .collect()
    )
    assert read_output(spark, f"{output_dir}/status").first().status == "complete"
    assert [row.importance_rank for row in ranking] == list(range(1, 11))
    importances_pdf = read_csv_folder(Path(output_dir) / "importances")
    assert [row.feature for row in ranking] == list(importances_pdf.Feature)
    assert (
        ranking[0].n_records
        == read_output(spark, f"{output_dir}/records").count()
        > ranking[0].n_used
        > 700
    )


def test_full_run_ranks_age_in_top_three_features(spark, medium_dir):
    ranking = (
        queries.full_run_job(spark, medium_dir).orderBy("importance_rank").collect()
    )
    assert "age" in [row.feature for row in ranking[:3]]


def test_dashboard_ranks_unscorable_patients_last(spark, saved_model, tmp_path):
    patients_df = table(
        spark,
        "patients",
        [
            make_patient(1, age=None),
            make_patient(2, age=85.0, bmi=None),
            make_patient(3, age=5.0),
        ],
    )
    top_risks_df = scoring.refresh_dashboard(saved_model, patients_df, str(tmp_path))
    assert collect_sorted_tuples(top_risks_df.select("risk_rank", "id", "bmi")) == [
        (1, 2, 27.0),
        (2, 3, 27.0),
        (3, 1, 27.0),
    ]
    bins = (
        read_output(spark, str(tmp_path / "risk_histogram")).orderBy("bin_no").collect()
    )
    assert [row.n_rows for row in bins] == [1, *[0] * 8, 1]
    with pytest.raises(ValueError, match="50 to 5000"):
        scoring.preview(patients_df, 49)


def test_cli_trained_model_works_with_other_commands(
    spark, small_dir, delivery, tmp_path, capsys
):
    screenings_path, lines_path, requests_path = (
        table_path(small_dir, name)
        for name in ("screenings", "patient_csv", "score_requests")
    )
    model_path = str(tmp_path / "run" / "model")
    commands = {
        ("run", delivery): "importance_ranking",
        ("load", "--layout", "delivery", delivery): "quarantine",
        ("merge", screenings_path, lines_path): "patients",
        ("profile", delivery): "densities",
        ("score", "--csv", delivery, model_path, str(tmp_path / "absent")): "scored",
        ("dashboard", model_path, screenings_path): "risk_histogram",
        ("explain", model_path, screenings_path): "shapley",
        ("answer", model_path, requests_path): "responses",
        ("drift", requests_path, screenings_path): "drift",
        ("calibrate", model_path, screenings_path, screenings_path): "calibrated",
        ("follow-requests", "top-risks", model_path, requests_path): "top_risks",
        ("follow-deliveries", lines_path): "load_report",
        ("query", "class_balance", small_dir, "--output"): "class_balance",
        ("query", "train_logistic", small_dir, "--output"): "coefficients",
    }
    for args, expected_output in commands.items():
        cli.main([*args, str(tmp_path / args[0])])
        assert any((tmp_path / args[0] / expected_output).rglob("_SUCCESS"))
        assert capsys.readouterr().out.count("\n") > 4


def test_resampling_before_split_leaks_data_and_inflates_precision(spark, medium_dir):
    comparison_df = experiments.compare_split_order(
        inputs.read_patients(spark, medium_dir), **FAST_TRAINING_PARAMS
    )
    resample_first, split_first = comparison_df.orderBy("step_order").collect()
    assert (split_first.step_order, split_first.n_leaked) == ("split_first", 0)
    assert (
        resample_first.n_leaked
        == resample_first.n_positive
        > 10 * split_first.n_positive
    )
    assert resample_first.precision > 2 * split_first.precision
