"""Check queries against small hand-computed examples that cover their tie-breaking and null handling.

All patients, CSV lines and requests are synthetic, and many of them are deliberately corrupted.
"""

import math
from dataclasses import replace

import pytest

from rarecast.plans.catalogue import QUERIES
from rarecast.sources.deliveries import HEADER_LINE
from rarecast.sources.tables import table_path
from tests.support import (
    make_archived_lines,
    body,
    make_patient,
    make_request,
    collect_sorted_tuples,
    write_rows,
)
from tests.test_explanations import TWO_STUMP_MODEL, make_stump

PATIENTS = [
    make_patient(4, age=10.0, bmi=20.0, gender="Male"),
    make_patient(2, age=20.0, bmi=30.0, gender="Male", stroke=1),
    make_patient(3, age=20.0, bmi=40.0),
    make_patient(5, age=30.0, bmi=10.0),
    make_patient(6, age=110.0, bmi=-1.0, gender="", stroke=1),
    make_patient(1, age=math.nan, bmi=math.inf, gender=None),
    make_patient(7, age=40.0, bmi=None, gender="male", stroke=9),
]
SCREENINGS = [
    make_patient(12, age=80.0, bmi=None, gender=None, stroke=1),
    make_patient(11, age=120.0, bmi=math.nan, work_type="", stroke=0),
    make_patient(13, age=None, stroke=None),
    make_patient(14, age=0.0, stroke=1),
]


def make_csv_line(patient_id, age, hypertension="0", bmi="25", gender="Male"):
    return f"{patient_id},{gender},{age},{hypertension},0,Yes,Private,Urban,90.5,{bmi},smokes,0"


LINES = [
    *make_archived_lines(
        [
            HEADER_LINE,
            make_csv_line(1, "+10"),
            make_csv_line(2, "20", "1.0"),
            make_csv_line(2, "60", gender="male"),
            "short",
        ]
    ),
    *make_archived_lines(
        [
            make_csv_line(3, " 30", "yes", "N/A"),
            make_csv_line(4, '""', "0.5", ""),
            make_csv_line("x", "nan"),
        ],
        "b.csv",
        100,
    ),
]


def make_case(case_id, algorithm, stroke, prediction, score, gender="Male"):
    inputs = {
        "gender": gender,
        "age": 1.0,
        "hypertension": 0,
        "heart_disease": 0,
        "avg_glucose_level": 1.0,
        "bmi": 1.0,
    }
    outcome = {
        "stroke": stroke,
        "prediction": prediction,
        "probability": None if score is None else [1 - score, score],
    }
    return {"case_id": case_id, "algorithm": algorithm, **inputs, **outcome}


CASES = [
    *[make_case(1, "knn", 1, 1, 0.9)] * 2,
    make_case(2, "knn", 0, 1, 0.8),
    make_case(3, "knn", 1, 0, 0.5, "Female"),
    make_case(4, "knn", 0, 0, 0.5),
    make_case(5, "knn", 9, 0, 0.2),
    make_case(1, "svm", 1, 0, None),
    make_case(2, "svm", 0, 0, 0.2),
    make_case(3, "svm", 1, 0, math.nan, "female"),
    make_case(6, "svm", None, 0, None),
]
REQUEST_LOG = [
    *[make_request(1, body(age=80, bmi=25.0), patient_id=12)] * 2,
    make_request(2, body(age=80, residence_type="Rural"), patient_id=11),
    make_request(3, body(), patient_id=12),
    make_request(4, body(Residence_type="Rural"), patient_id=13),
    make_request(5, body(age=-1, bmi=None)),
    make_request(6, None, caller=2),
]

# Above age 70, the margin is 0.1 for the old model and 1 for the current model. Below that, both are 0.
OLD_RISK = 1 / (1 + math.exp(-0.2))
NEW_RISK = 1 / (1 + math.exp(-2))
MODELS = [
    TWO_STUMP_MODEL,
    replace(
        TWO_STUMP_MODEL,
        version=2,
        tree_weights=(1.0,),
        nodes=make_stump(0, 0, 7.0, 0.0, 1.0),
    ),
]

# Query name -> (filter predicate, expected rows in ascending order).
EXPECTED = {
    "infer_csv_schema": (
        "column_name IN ('age', 'hypertension', 'bmi')",
        [
            ("a.csv", "age", "bigint", 3),
            ("a.csv", "bmi", "bigint", 3),
            ("a.csv", "hypertension", "double", 3),
            ("b.csv", "age", "double", 1),
            ("b.csv", "bmi", "string", 0),
            ("b.csv", "hypertension", "string", 2),
        ],
    ),
    "csv_cast_failures": (
        "column_name IN ('age', 'hypertension')",
        [("age", 1, 4, 0, None), ("hypertension", 0, 3, 2, "0.5")],
    ),
    "study_profile_job": (
        "column_name IN ('age', 'gender') AND statistic IN ('missing_percent', 'q1', 'std', 'top_count')",
        [
            ("complete", "age", "missing_percent", 0),
            ("complete", "age", "q1", 15),
            ("complete", "age", "std", math.sqrt(1400 / 2)),
            ("complete", "gender", "missing_percent", 0),
            ("complete", "gender", "top_count", 2),
            ("raw", "age", "missing_percent", 20),
            ("raw", "age", "q1", 17.5),
            ("raw", "age", "std", math.sqrt(1400 / 3)),
            ("raw", "gender", "missing_percent", 0),
            ("raw", "gender", "top_count", 4),
        ],
    ),
    "impute_bmi_mean": (
        "id IN (1, 6, 12)",
        [
            ("patients", 1, 19.8, True),
            ("patients", 6, -1, False),
            ("screenings", 12, 19.8, True),
        ],
    ),
    "missing_value_profile": (
        "n_missing > 0",
        [
            ("age", 2, "double", 7, 6, 1, 100 / 7),
            ("bmi", 9, "double", 7, 5, 2, 200 / 7),
            ("gender", 1, "string", 7, 6, 1, 100 / 7),
        ],
    ),
    "describe_categorical": ("column_name = 'gender'", [("gender", 6, 4, "Female", 2)]),
    "category_counts": (
        "share < 1",
        [
            ("gender", "", 1, 0.2),
            ("gender", "Female", 2, 0.4),
            ("gender", "Male", 2, 0.4),
            ("stroke", "0", 3, 0.6),
            ("stroke", "1", 2, 0.4),
        ],
    ),
    "class_balance": ("true", [(0, 4, 400 / 6, False, 2), (1, 2, 200 / 6, True, 2)]),
    "distinct_values_first_seen": (
        "column_name = 'gender'",
        [("gender", "", 2, 6), ("gender", "Female", 1, 3), ("gender", "Male", 0, 2)],
    ),
    "box_stats": (
        "true",
        [
            ("age", 20, 20, 30, 10, 30, 0, 1),
            ("avg_glucose_level", 90, 90, 90, 90, 90, 0, 0),
            ("bmi", 10, 20, 30, -1, 40, 0, 0),
        ],
    ),
    "feature_bins_by_class": (
        "column_name != 'bmi'",
        [
            ("age", 0, 0, 2, 10, 20, 2 / 3),
            ("age", 0, 1, 1, 20, 20, 1 / 3),
            ("age", 1, 0, 1, 30, 30, 1),
            ("age", 9, 1, 1, 110, 110, 1),
            ("avg_glucose_level", 0, 0, 3, 90, 90, 0.6),
            ("avg_glucose_level", 0, 1, 2, 90, 90, 0.4),
        ],
    ),
    "outcome_by_subgroup": (
        "column_name IN ('gender', 'hypertension')",
        [
            ("gender", "Female", 2, 0, 0, 0),
            ("gender", "Male", 2, 1, 0.5, None),
            ("hypertension", "0", 6, 2, 1 / 3, None),
        ],
    ),
    "single_feature_auc": (
        "column_name IN ('age', 'bmi', 'hypertension')",
        [("age", 2, 3, 4.5 / 6), ("bmi", 1, 3, 2 / 3), ("hypertension", 2, 4, 0.5)],
    ),
    "balanced_weights": ("id IN (1, 2, 7)", [(1, 0, 0.75), (2, 1, 1.5)]),
    "final_knn_job": (
        "true",
        [
            (2, 1, 1, 0, 0.75),
            (3, 0, 1, 0, 0.75),
            (4, 0, 1, 0, 0.75),
            (5, 0, 1, 0, 0.75),
        ],
    ),
    "confusion_matrix": (
        "true",
        [
            *[("knn", 0, 0, 1), ("knn", 0, 1, 1), ("knn", 1, 0, 1), ("knn", 1, 1, 2)],
            *[("svm", 0, 0, 1), ("svm", 0, 1, 0), ("svm", 1, 0, 2), ("svm", 1, 1, 0)],
        ],
    ),
    "model_leaderboard": (
        "true",
        [
            ("knn", 3, 1 / 3, 0.5, 0.5, 0.5, 1 / 3, 1, 1),
            ("svm", 3, 1 / 3, 0, 0, 0, 1 / 6, 1, 2),
        ],
    ),
    "roc_curve": (
        "true",
        [
            ("knn", 0.5, 3, 2, 1, 1, 0.6),
            ("knn", 0.8, 2, 1, 2 / 3, 0.5, 2 / 3),
            ("knn", 0.9, 2, 0, 2 / 3, 0, 1),
        ],
    ),
    "threshold_sweep": (
        "algorithm = 'knn' AND threshold_percent IN (49, 50, 80, 81, 90)",
        [
            ("knn", 49, 0, 2, 0, 3, 0.6, 1, 0.75, False),
            ("knn", 50, 1, 1, 1, 2, 2 / 3, 2 / 3, 2 / 3, False),
            ("knn", 80, 2, 0, 1, 2, 1, 2 / 3, 0.8, True),
            ("knn", 81, 2, 0, 1, 2, 1, 2 / 3, 0.8, False),
            ("knn", 90, 2, 0, 3, 0, 0, 0, 0, False),
        ],
    ),
    "gender_fairness": (
        "true",
        [
            ("knn", "Female", 1, 1, 0, 0, None, 1),
            ("knn", "Male", 3, 1, 2 / 3, 1, 0.5, 0),
            ("svm", "Male", 2, 1, 0, 0, 0, 0),
        ],
    ),
    "risk_band_outcomes": (
        "true",
        [
            ("knn", "High", 2, 2, 2, 0.9, 1),
            ("knn", "Low", 3, 2, 1, 0.4, 0.5),
            ("knn", "Medium", 1, 1, 0, 0.8, 0),
            ("svm", "Low", 1, 1, 0, 0.2, 0),
            ("svm", "Unknown", 3, 2, 2, None, 1),
        ],
    ),
    "soft_vote_ensemble": (
        "case_id IN (1, 2, 6)",
        [
            (1, 1, 0.9, 0.9, 0.9, 1),
            (2, 2, 0.5, 0.2, 0.8, 0),
            (6, 0, None, None, None, None),
        ],
    ),
    "preview_rows": (
        "row_no IN (1, 3)",
        [(1, 11, 120, 90, None, 0), (3, 13, None, 90, 27, None)],
    ),
    "validate_screenings": (
        "id < 14",
        [
            (
                11,
                "Female",
                120,
                0,
                0,
                "Yes",
                "",
                "Urban",
                90,
                None,
                "never smoked",
                False,
                "work_type,bmi",
            ),
            (
                12,
                "Male",
                80,
                0,
                0,
                "Yes",
                "Private",
                "Urban",
                90,
                25,
                "never smoked",
                True,
                "",
            ),
            (
                13,
                "Female",
                None,
                0,
                0,
                "Yes",
                "Private",
                "Urban",
                90,
                27,
                "never smoked",
                False,
                "age",
            ),
        ],
    ),
    "rescore_after_model_change": (
        "true",
        [
            ("Low", "Low", 1, 0.5, 0.5),
            ("Medium", "High", 2, OLD_RISK, NEW_RISK),
            ("Unknown", "Unknown", 1, None, None),
        ],
    ),
    "request_default_usage": (
        "field IN ('age', 'bmi', 'gender', 'residence_type')",
        [
            (1, "bmi", 4, 3, 0.75),
            (1, "gender", 4, 4, 1),
            (1, "residence_type", 4, 3, 0.75),
        ],
    ),
    "caller_reject_rates": ("true", [(1, 6, 5, 4, 0, 1, 0.2), (2, 1, 1, 0, 1, 0, 1)]),
    "served_risk_vs_outcome": ("true", [(1, 1, 0, 1, 1, 1, 0.5, 0.5)]),
    "screening_risk_histogram": (
        "n_rows > 0",
        [(0, 0.5, 0.45 + NEW_RISK / 10, 1), (9, 0.05 + 0.9 * NEW_RISK, NEW_RISK, 2)],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("worked"))
    tables = {
        "patients": PATIENTS,
        "screenings": SCREENINGS,
        "patient_csv": LINES,
        "scored_cases": CASES,
        "score_requests": REQUEST_LOG,
        "saved_models": [
            model.to_table(spark).first().asDict(recursive=True) for model in MODELS
        ],
    }
    for name, rows in tables.items():
        write_rows(table_path(data_dir, name), name, rows)
    return data_dir


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, worked_dir, name):
    predicate, expected = EXPECTED[name]
    assert collect_sorted_tuples(
        QUERIES[name](spark, worked_dir).filter(predicate)
    ) == [pytest.approx(row) for row in expected]
