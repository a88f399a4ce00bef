import hashlib
import math
import random
import re

import pytest
from pyspark.sql.functions import col, inline

from rarecast.llm import identifiers, queries, sanitisation
from rarecast.llm.sanitisation import RedactionPolicy
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

# All addresses and numbers below are synthetic.
FRAGMENTS = [
    *"  ..@-+()_\n😀é",
    *(
        "a",
        "0",
        "255",
        "256",
        "007",
        "99999999999",
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
    ),
]


def find_reference_spans(text):
    matches = [
        (match.start(), detector_index, f"{kind}:{match.start()}:{match.end()}")
        for detector_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for _, _, span in sorted(matches)]


def make_corpus_with_quasi_identifier():
    """Build texts where one email always co-occurs with two rare terms. Only the first has a common generalised form."""
    pii_texts = [
        f"😀 the Zorblat of quuxville {i} wrote from zorblat@mail.example today"
        for i in range(4)
    ]
    background_texts = [
        f"the zone of {i} wrote from home today by mail for example, zoological"
        for i in range(60)
    ]
    return [
        *pii_texts,
        "only Zorblat is named",
        "rarity beside once@mail.example",
        *background_texts,
    ]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4@5.6.7.8", "999.1.2.3.4", "é 1.2.3.4, " * 700]
    with_conflicting_columns(make_documents(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows_by_id = collect_by_doc_id(queries.personal_data_spans(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        expected = find_reference_spans(text)
        counts = [
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_DETECTORS
        ]
        assert [
            span
            for span in rows_by_id[doc_id].spans.split(",")
            if span and not span.startswith("term")
        ] == expected
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(expected).encode()).hexdigest(),
        )


def test_disclosure_equals_pmi_divided_by_entity_information_content(spark):
    texts = make_corpus_with_quasi_identifier()
    rows_by_term = {
        row.term: row
        for row in sanitisation.find_revealing_terms(
            make_documents(spark, texts)
        ).collect()
    }
    information_content = math.log(len(texts) / 4)
    assert {term: row.discloses for term, row in rows_by_term.items()} == pytest.approx(
        {
            "zorblat": (information_content + math.log(4 / 5)) / information_content,
            "quuxville": 1,
            "qu*": 1,
        }
    )


@pytest.mark.parametrize(
    ("everywhere", "elsewhere"),
    [(False, "only Zorblat is named"), (True, "only zo* is named")],
)
def test_quasi_identifiers_are_generalised_when_safe_and_otherwise_redacted(
    spark, everywhere, elsewhere
):
    texts = make_corpus_with_quasi_identifier()
    sanitised_by_id = collect_by_doc_id(
        sanitisation.sanitise(
            make_documents(spark, texts), RedactionPolicy(everywhere=everywhere)
        )
    )
    assert [sanitised_by_id[doc_id].text for doc_id in range(3, len(texts))] == [
        "😀 the zo* of [REDACTED] 3 wrote from [EMAIL] today",
        elsewhere,
        "rarity beside [EMAIL]",
        *texts[6:],
    ]


def test_preserves_edge_case_rows_and_fully_redacts_overlapping_spans(spark):
    cases = {
        **{
            text: text
            for text in [*EDGE_CASE_TEXTS, "a." * 20_000 + "@", "1 " * 20_000]
        },
        "x@" + "b." * 20_000 + "c": "[EMAIL]",
        "1.2.3.4@5.6.7.8 +1 555 010 0199@b.example!": "[EMAIL] [PHONE]!",
        "é 1.2.3.4, " * 5000: "é [IP], " * 5000,
    }
    ids = [None, *range(1, len(cases))]
    docs_df = with_conflicting_columns(make_documents(spark, list(cases) * 2, ids * 2))
    sanitised_df = sanitisation.sanitise(docs_df)
    assert sanitised_df.columns == docs_df.columns
    actual = [row.text for row in sanitised_df.orderBy("doc_id").collect()]
    assert actual[::2] == actual[1::2] == list(cases.values())
    assert sanitisation.sanitise(docs_df.limit(0)).collect() == []


def test_detects_custom_entity_kinds(spark):
    kinds = [
        *identifiers.ENTITY_KINDS,
        identifiers.EntityKind("illness", r"(?i)\bdragon pox\b"),
    ]
    span = (
        make_documents(spark, ["Has Dragon pox"])
        .select(inline(identifiers.find_entities(col("text"), kinds)))
        .first()
    )
    assert (span.kind, span.start, span.end, span.entity) == (
        "illness",
        4,
        14,
        "illness:dragon pox",
    )


def test_detects_quasi_identifier_regardless_of_distance_from_entity(spark):
    # The name and email address are synthetic.
    body = "thanks for the letter " * 200
    pii_texts = [f"Dear Zorblat {body} {i} post@mail.example" for i in range(5)]
    background_texts = [
        f"Dear zoologist {body} {i % 5} post by mail for example" for i in range(60)
    ]
    sanitised_by_id = collect_by_doc_id(
        sanitisation.sanitise(make_documents(spark, pii_texts + background_texts))
    )
    assert [sanitised_by_id[doc_id].text for doc_id in range(65)] == [
        f"Dear zo* {body} {i} [EMAIL]" for i in range(5)
    ] + background_texts


@pytest.mark.parametrize("endings", [["today"], ["today", "again"], ["today"] * 5])
def test_redacts_person_mentioned_in_few_or_duplicate_documents(spark, endings):
    # The name and email address are synthetic.
    pii_texts = [f"Zorblat wrote from post@mail.example {ending}" for ending in endings]
    background_texts = [
        f"zoologist {i} wrote from home today and again by post or mail for example"
        for i in range(200)
    ]
    actual = [
        row.text
        for row in sanitisation.sanitise(
            make_documents(spark, pii_texts + background_texts)
        )
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        actual
        == [f"zo* wrote from [EMAIL] {ending}" for ending in endings] + background_texts
    )


def test_quasi_identifiers_match_brute_force_cooccurrence_counts(spark):
    # The email addresses are synthetic. The words are too short to be generalised.
    rng = random.Random(0)
    texts = [
        " ".join(
            [f"w{int(rng.paretovariate(0.4)) % 999}" for _ in range(8)]
            + [f"u{user_id}@m.ex" for user_id in user_ids]
        )
        for user_ids in (
            rng.sample(range(60), rng.choice([0, 0, 1, 3])) for _ in range(150)
        )
    ]
    texts += [*texts[:20], "solo a@m.ex b@m.ex"]
    term_index, entity_index, expected = {}, {}, {}
    for doc_id, text in enumerate(texts):
        for inverted_index, pattern in (
            (term_index, r"\w+"),
            (entity_index, r"\S+@\S+"),
        ):
            for value in re.findall(pattern, text):
                inverted_index.setdefault(value, set()).add(doc_id)
    for entity, entity_doc_ids in entity_index.items():
        for term, term_doc_ids in term_index.items():
            if n_cooccurrences := len(entity_doc_ids & term_doc_ids):
                expected[f"email:{entity}", term] = 1 + math.log(
                    n_cooccurrences / len(term_doc_ids),
                    len(texts) / len(entity_doc_ids),
                )
    actual = sanitisation.find_revealing_terms(
        make_documents(spark, texts), RedactionPolicy(significance=1)
    ).collect()
    assert actual and {
        (row.entity, row.term): row.discloses for row in actual
    } == pytest.approx(
        {pair: disclosure for pair, disclosure in expected.items() if disclosure >= 0.8}
    )
