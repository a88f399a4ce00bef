"""Check each query that has a SQL equivalent against DuckDB on typical, edge-case and empty tables."""

import math
import random

import pytest

from rarecast.plans import (
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    ingest,
    ingest_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    research,
    research_sql,
    sampling,
    sampling_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
    upkeep,
    upkeep_sql,
)
from rarecast.schema import ATTRIBUTE_FIELDS
from rarecast.sources.tables import SCHEMAS, table_path
from tests.support import (
    make_archived_lines,
    assert_same_rows,
    body,
    read_rows,
    make_request,
    run_sql,
    write_rows,
)

STATEMENTS = {
    ingest.load_patient_csv: ingest_sql.TYPED_RECORDS,
    ingest.infer_csv_schema: ingest_sql.INFERRED_TYPES,
    ingest.csv_cast_failures: ingest_sql.CAST_FAILURES,
    ingest.load_with_fallback: ingest_sql.UNIONED_SOURCES,
    ingest.merge_deliveries: ingest_sql.MERGED_PATIENTS,
    preparation.drop_incomplete_rows: preparation_sql.COMPLETE_PATIENTS,
    preparation.impute_bmi_mean: preparation_sql.IMPUTED_BMI,
    preparation.recode_categories: preparation_sql.CATEGORY_CODES,
    preparation.minmax_study_matrix: preparation_sql.SCALED_MATRIX,
    preparation.describe_study_matrix: preparation_sql.SCALED_SUMMARY,
    preparation.category_index: preparation_sql.CATEGORY_INDEXES,
    preparation.one_hot_features: preparation_sql.ONE_HOT_SLOTS,
    preparation.standard_scaled_features: preparation_sql.SCALED_SLOTS,
    profiling.study_profile_job: profiling_sql.STAGE_PROFILES,
    profiling.missing_value_profile: profiling_sql.MISSING_VALUES,
    profiling.describe_numeric: profiling_sql.NUMERIC_SUMMARY,
    profiling.describe_categorical: profiling_sql.TEXT_SUMMARY,
    profiling.category_counts: profiling_sql.VALUE_PROPORTIONS,
    profiling.class_balance: profiling_sql.CLASS_SIZES,
    profiling.distinct_values_first_seen: profiling_sql.FIRST_SEEN_VALUES,
    profiling.box_stats: profiling_sql.BOX_PLOT_STATS,
    profiling.feature_bins_by_class: profiling_sql.CLASS_HISTOGRAMS,
    research.correlation_matrix: research_sql.CORRELATIONS,
    research.outcome_by_subgroup: research_sql.SUBGROUP_RATES,
    research.single_feature_auc: research_sql.FEATURE_AUC,
    sampling.stratified_folds: sampling_sql.FOLDS,
    sampling.balanced_weights: sampling_sql.CLASS_WEIGHTS,
    training.knn_classify: training_sql.SCREENING_VOTES,
    training.final_knn_job: training_sql.PATIENT_VOTES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.model_leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_METRICS,
    evaluation.gender_fairness: evaluation_sql.GENDER_GAPS,
    evaluation.risk_histogram: evaluation_sql.SCORE_BINS,
    evaluation.risk_band_outcomes: evaluation_sql.RISK_BAND_OUTCOMES,
    evaluation.soft_vote_ensemble: evaluation_sql.SOFT_VOTES,
    evaluation.export_predictions: evaluation_sql.EXPORTED_ROWS,
    scoring.batch_score_job: scoring_sql.SCORED_SCREENINGS,
    scoring.risk_dashboard_job: scoring_sql.HIGHEST_RISKS,
    scoring.screening_risk_histogram: scoring_sql.RISK_BINS,
    scoring.preview_rows: scoring_sql.FIRST_SCREENINGS,
    scoring.validate_screenings: scoring_sql.VALIDATED_SCREENINGS,
    scoring.rescore_after_model_change: scoring_sql.BAND_MIGRATION,
    scoring.score_requests_job: scoring_sql.REQUEST_RESULTS,
    scoring.request_rejects: scoring_sql.REJECT_REASONS,
    scoring.request_default_usage: scoring_sql.DEFAULT_USAGE,
    scoring.caller_reject_rates: scoring_sql.REJECT_RATES,
    scoring.served_risk_vs_outcome: scoring_sql.RESPONSE_METRICS,
    explanation.importance_report_job: explanation_sql.RANKED_IMPORTANCES,
    streams.stream_ingest_deliveries: streams_sql.LOAD_REPORT,
    streams.stream_score_requests_job: streams_sql.RESPONSES,
    streams.stream_daily_risk_bands: streams_sql.DAILY_BANDS,
    streams.stream_top_risk_per_caller: streams_sql.TOP_RISKS,
    streams.stream_latest_risk_upsert: streams_sql.LATEST_RISKS,
    upkeep.input_drift_job: upkeep_sql.DAILY_PSI,
}

# Synthetic, deliberately corrupted values.
EDGE_CASE_VALUES = {
    "string": [None, "", " ", "male", "N/A", "Ｍale", "🏘", 'a "b", c', "x" * 5000],
    "double": [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 120.0, 1e6],
    "int": [None, -1, 2, 9],
}
EDGE_CASE_LINES = [
    "",
    ",,,,,,,,,,,",
    "7,,,,,,,,,,,",
    '"8","N/A","","1.0",0.5,"a ""b"", c", x ,é,1e999,.5,#,3e9',
]
EDGE_CASE_SCORES = [
    None,
    [],
    [0.3],
    [0.5, 0.5],
    [0.2, 0.8],
    [1.0, 0.0],
    [0.0, 1.0],
    [0.1, None],
    [0.0, math.nan],
]


@pytest.fixture(scope="module")
def awkward_dir(spark, small_dir, tmp_path_factory):
    """Write the small tables with edge-case values and skew: one key or duplicate group has a third of the rows."""
    rng = random.Random(7)

    def corrupt_row(row):
        fields_to_corrupt = [
            field
            for field in ATTRIBUTE_FIELDS
            if field.name in row and rng.random() < 0.03
        ]
        return {
            **row,
            **{
                field.name: rng.choice(EDGE_CASE_VALUES[field.dtype])
                for field in fields_to_corrupt
            },
        }

    def make_edge_case_rows(name):
        rows = read_rows(small_dir, name)
        return [
            *map(corrupt_row, rows),
            *[{**rows[1], "id": -key} for key in range(len(rows) // 2)],
        ]

    lines, request_log, cases = (
        read_rows(small_dir, name)
        for name in ("patient_csv", "score_requests", "scored_cases")
    )
    cases = list(
        {(row["case_id"], row["algorithm"]): corrupt_row(row) for row in cases}.values()
    )
    for row in rng.sample(cases, 200):
        row["probability"] = rng.choice(EDGE_CASE_SCORES)
    tables = {
        "patients": make_edge_case_rows("patients"),
        "screenings": make_edge_case_rows("screenings"),
        "patient_csv": [
            *lines,
            *make_archived_lines(EDGE_CASE_LINES, "007", 10_000),
            *make_archived_lines(EDGE_CASE_LINES, "", 20_000),
            *make_archived_lines([lines[1]["line"]] * 400, "März + 50%/*.csv", 30_000),
        ],
        "score_requests": [
            *request_log,
            *[request_log[0]] * 1000,
            *[
                make_request(
                    key, body(), patient_id=-5, hour=key % 3 * 11.999, delay_hours=key
                )
                for key in range(500)
            ],
        ],
        "scored_cases": [*cases, *[cases[0]] * 600],
        "saved_models": read_rows(small_dir, "saved_models")[:1],
    }
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    for name, rows in tables.items():
        write_rows(table_path(data_dir, name), name, rng.sample(rows, len(rows)))
    return data_dir


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    """Write a dataset in which every table except saved_models is empty."""
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        write_rows(
            table_path(data_dir, name),
            name,
            read_rows(small_dir, name) if name == "saved_models" else [],
        )
    return data_dir


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_matches_duckdb_on_typical_tables(spark, small_dir, query):
    assert_same_rows(
        query(spark, small_dir).toArrow(), run_sql(STATEMENTS[query], small_dir)
    )


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_matches_duckdb_on_edge_case_tables(spark, awkward_dir, many_partitions, query):
    assert_same_rows(
        query(spark, awkward_dir).toArrow(), run_sql(STATEMENTS[query], awkward_dir)
    )


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_matches_duckdb_on_empty_tables(spark, empty_dir, query):
    assert_same_rows(
        query(spark, empty_dir).toArrow(), run_sql(STATEMENTS[query], empty_dir)
    )
