import json
import random

import pytest

from rarecast.jobs import service
from rarecast.schema import INPUTS
from rarecast.sources import requests
from rarecast.sources.sinks import resolve_current_version, read_output
from tests.support import body, make_patient, make_request, table, collect_sorted_tuples

# Synthetic request bodies, many of them deliberately corrupted.
MALFORMED_BODIES = [
    *(None, "", " ", "null", "true", "3", '"text"', "[]", f"[{body()}]", "age=61"),
    *(
        body()[:-1],
        body() + "}",
        body() + " x",
        body() * 2,
        f"{body()},{body()}",
        body() + "]}",
    ),
    *(
        body().replace('"', "'"),
        body()[:-1] + ",}",
        "\ufeff" + body(),
        body() + "// note",
    ),
    *[
        body(note=0).replace("0}", text + "}")
        for text in ("NaN", "01", "+1", ".5", "[1,x]", '"\\x"', '"\t"')
    ],
    *[
        body(bmi=0).replace("0}", text + "}")
        for text in ("Infinity", "true5", "nullx", "[1,x]", "[1,]", '"\\x"')
    ],
]
VALIDATION_ERROR_CASES = {
    "{}": {"age": "absent", "avg_glucose_level": "absent"},
    '{"Age": 1, "note": {"age": 1}, "avg_glucose_level": 1}': {"age": "absent"},
    body(age=None, bmi=None, gender=None): {
        "gender": "null_value",
        "age": "null_value",
        "bmi": "null_value",
    },
    body(age="true", bmi="null"): {"age": "not_number", "bmi": "not_number"},
    body(age=[None], bmi={"value": 1}): {"age": "not_number", "bmi": "not_number"},
    body(age="", bmi="Infinity"): {"age": "not_number", "bmi": "not_number"},
    body(age=120.01, bmi=-1): {"age": "out_of_domain", "bmi": "out_of_domain"},
    body(hypertension=0.5, heart_disease=3e10): {
        "hypertension": "out_of_domain",
        "heart_disease": "out_of_domain",
    },
    body(gender="male", Residence_type=1): {
        "gender": "out_of_domain",
        "residence_type": "out_of_domain",
    },
    body(gender=["Male"], ever_married=True): {
        "gender": "out_of_domain",
        "ever_married": "out_of_domain",
    },
    body(bmi=7).replace("7", "1e999"): {"bmi": "out_of_domain"},
    body()[:-1] + ', "age" :\n null}': {"age": "null_value"},
}
VALID_CASES = {
    body(age=0): {"age": 0.0},
    body(age=" 1.2e2 ", hypertension=True, heart_disease="1.0"): {
        "age": 120.0,
        "hypertension": 1,
        "heart_disease": 1,
    },
    body(bmi=False, residence_type="Rural"): {"bmi": 0.0, "residence_type": "Urban"},
    body(note='"bmi": null, "age":true', _seal=1, _items=[], _broken=None): {
        "age": 60.0,
        "bmi": 25.0,
    },
    '\n {"age": null, "avg_glucose_level": 1, "age": 2, "note": {"a": 1, "a": 2}}\t': {
        "age": 2.0
    },
    '{"\\u0061ge": 3, "avg_glucose_level": 1, "gender": "\\u004fther"}': {
        "age": 3.0,
        "gender": "Other",
    },
}


def decode_bodies(spark, bodies):
    requests_df = table(
        spark,
        "score_requests",
        [make_request(key, text) for key, text in enumerate(bodies)],
    )
    return requests.decode(requests_df).orderBy("request_id").collect()


def test_body_is_malformed_unless_single_strict_json_object(spark):
    for row in decode_bodies(spark, MALFORMED_BODIES):
        assert (row.is_valid, row.is_malformed, dict(row.faults)) == (
            False,
            True,
            {"body": "malformed"},
        ), row.body


def test_reports_first_validation_error_per_field(spark):
    for row in decode_bodies(spark, VALIDATION_ERROR_CASES):
        assert dict(row.faults) == VALIDATION_ERROR_CASES[row.body], row.body
        assert not row.is_valid and all(row[name] is None for name in INPUTS)


def test_valid_requests_decode_to_typed_values(spark):
    for row in decode_bodies(spark, VALID_CASES):
        assert row.is_valid and not row.faults, row.body
        assert {name: row[name] for name in VALID_CASES[row.body]} == VALID_CASES[
            row.body
        ]


def test_nesting_depth_and_length_do_not_make_body_malformed(spark):
    def make_body_with_field(key, value):
        return f'{body()[:-1]}, "{key}": {value}}}'

    nested = '[{"a":' * 3000 + "[1, true]" + "}]" * 3000
    digits = "1" * 5000
    expected = {
        make_body_with_field("note", "[" * 998 + "]" * 998): {},
        make_body_with_field("note", nested): {},
        make_body_with_field("note", f"[{digits}]"): {},
        make_body_with_field("k" * 60_000, f"-{digits}.5e{digits}"): {},
        make_body_with_field("bmi", "27." + digits): {},
        make_body_with_field("bmi", digits): {"bmi": "out_of_domain"},
        make_body_with_field("bmi", nested): {"bmi": "not_number"},
        **{
            make_body_with_field("note", nested.replace("1, true", x)): {
                "body": "malformed"
            }
            for x in ("1,", "NaN", "1]", '"')
        },
        make_body_with_field("note", "0" + digits): {"body": "malformed"},
    }
    assert [dict(row.faults) for row in decode_bodies(spark, expected)] == list(
        expected.values()
    )


def test_malformed_flag_matches_python_json_parser_on_fuzzed_bodies(spark):
    rng = random.Random(3)
    original = body(
        gender="Male",
        bmi=None,
        hypertension=True,
        heart_disease=[1, {"a": False}],
        note={"b": ["c"]},
    )

    def mutate_body():
        start = rng.randrange(len(original) + 1)
        return (
            original[:start]
            + rng.choice(["", *'{}[]",:\\ 0e.-'])
            + original[start + rng.randrange(3) :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    for row in decode_bodies(spark, [mutate_body() for _ in range(4000)]):
        assert row.is_malformed != is_json_object(row.body), row.body


def test_service_deduplicates_requests_and_echoes_defaults(
    spark, saved_model, tmp_path
):
    requests_df = table(
        spark,
        "score_requests",
        [make_request(1, body()), make_request(2, body(age=121))] * 2,
    )
    results_df = service.answer_requests(saved_model, requests_df, str(tmp_path))
    assert collect_sorted_tuples(results_df.select("request_id", "status")) == [
        (1, "scored"),
        (2, "rejected"),
    ]

    lines_df = spark.read.text(
        resolve_current_version(spark, str(tmp_path / "responses"))
    )
    (response,) = [json.loads(row.value) for row in lines_df.collect()]
    assert response["stroke_risk_probability"] == pytest.approx(
        results_df.filter("request_id = 1").first().risk
    )
    assert response["stroke_prediction"] == (response["stroke_risk_probability"] > 0.5)
    assert list(response["input"].values()) == [
        "Male",
        60,
        0,
        0,
        "No",
        "Private",
        "Urban",
        100.5,
        25,
        "Unknown",
    ]
    assert collect_sorted_tuples(read_output(spark, str(tmp_path / "rejects"))) == [
        (2, body(age=121), [("age", "out_of_domain")])
    ]


def test_record_scoring_matches_batch_scoring(spark, saved_model):
    patient = make_patient(1, age=81.0, heart_disease=1)
    (result,) = service.score_valid_requests(
        saved_model, requests.from_records(spark, [{"age": -1}, patient])
    ).collect()
    assert result.request_id == 1
    assert (
        result.risk
        == saved_model.predict(table(spark, "patients", [patient])).first().risk
    )
