"""Tests for secret scanning. All passwords, keys and tokens in this file are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarecast.llm import guess_cost, queries, secret_scan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    with_conflicting_columns,
)

PASSWORD_RANKS = {"password": 2, "dragon": 10, "horse": 900, "required": 500}

REFERENCE_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"  =:\"'\né😀",
    "token",
    "API_key",
    "Passwd",
    "ſecret",
    "AKIA",
    "ABCDEFGH",
    "0123456789ab",
    "abx",
]


def find_reference_spans(text):
    matches = [
        (match.start(), detector_index, f"{kind}:{match.start()}:{match.end()}")
        for detector_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def brute_force_min_cost(value, start=0):
    if start == len(value):
        return 0
    repeats = dict(guess_cost._match_repeats(value, PASSWORD_RANKS)).get(start, [])
    matches = [
        *guess_cost._match_words(value, start, PASSWORD_RANKS),
        *guess_cost._match_dates(value, start),
    ]
    matches += guess_cost._match_keyboard_walks(value, start)
    candidates = [
        (start + 1, 1),
        *[
            (end, cost + guess_cost.COST_PER_PATTERN)
            for _, end, cost in matches + repeats
        ],
    ]
    return min(cost + brute_force_min_cost(value, end) for end, cost in candidates)


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(2000)]
    texts += [*EDGE_CASE_TEXTS, "token=token: abcdef", "token=" + "q9Z" * 10_000]
    with_conflicting_columns(make_documents(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows_by_id = collect_by_doc_id(queries.secret_spans(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        expected = find_reference_spans(text)
        counts = [
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_DETECTORS
        ]
        assert [
            span
            for span in rows_by_id[doc_id].spans.split(",")
            if span and "credential" not in span
        ] == expected
        assert rows_by_id[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(expected).encode()).hexdigest(),
        )


def test_segments_value_into_constituent_patterns():
    value = "Dr4gon24.12.1987zxcvbnm,J%qxoxoxoxoxo"
    assert [
        (segment.kind, value[segment.start : segment.end])
        for segment in guess_cost.find_min_cost_segments(value, PASSWORD_RANKS)
    ] == [
        ("word", "Dr4gon"),
        ("date", "24.12.1987"),
        ("walk", "zxcvbnm,"),
        ("brute_force", "J%q"),
        ("repeat", "xoxoxoxoxo"),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["horse", "1999", "qwer", "aa", "3", "İ", "0102"]), max_size=3
    ).map("".join)
)
def test_segmentation_has_minimum_cost_and_no_gaps(value):
    segments = guess_cost.find_min_cost_segments(value, PASSWORD_RANKS)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert sum(segment.cost for segment in segments) == pytest.approx(
        brute_force_min_cost(value)
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('db_pwd => "k9$Tq!x7 Lm2#"', [("credential", "k9$Tq!x7 Lm2#")]),
        ("postgres://ann:v8!kQz3^pW@db.example/x", [("credential", "v8!kQz3^pW")]),
        ("My passphrase is Xk3!v9Qz7w.", [("credential", "Xk3!v9Qz7w")]),
        ("run --password Dragon1987", [("weak_credential", "Dragon1987")]),
        ("pwd: password", [("weak_credential", "password")]),
        ("pwd: required", []),
        ("The password is unquestionably long", []),
        (
            "pwd = ${DB_PASSWORD} or pwd=<your-password> or pwd: ******** or pwd = os.environ['X']",
            [],
        ),
        ("k9$Tq!x7Lm2# stands in no context", []),
    ],
)
def test_classifies_values_in_credential_contexts_by_guess_cost(text, expected):
    credential_findings = [
        finding
        for finding in secret_scan.scan_text(text, PASSWORD_RANKS)
        if finding.kind not in secret_scan.BASE_KINDS
    ]
    assert [
        (finding.kind, text[finding.start : finding.end])
        for finding in credential_findings
    ] == expected


def test_corpus_words_lower_guess_cost_and_all_rows_are_scanned(spark):
    texts = [
        "Plimborath, plimborath and vendushka.",
        "pwd=plimborath7",
        "pwd=plimborath7",
        "pwd=htarobmilp7",
    ]
    actual = (
        secret_scan.find_secrets(make_documents(spark, texts, [0, 1, 1, None]))
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.kind for span in row.spans] for row in actual] == [
        ["credential"],
        [],
        *[["weak_credential"]] * 2,
    ]
    assert secret_scan.get_frequent_words(make_documents(spark, texts), 2) == [
        "plimborath",
        "and",
    ]
    assert secret_scan.find_secrets(make_documents(spark, [])).collect() == []
