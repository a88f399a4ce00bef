from collections import Counter

import pytest

from rarecast.llm import decontamination, queries
from rarecast.llm.tables import read_corpus_table
from rarecast.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic benchmark question with slots for names, numbers, a unit and a pronoun.
QUESTION_TEMPLATE = (
    "{a} walks {n} {u} to school while {b} rides {m} {u} to work. Later {c} gives {d} a map of {p} route. "
    "How much farther than {e} does {f} travel?"
)


def make_question(
    names="Ann Bob Ann Bob Ann Bob",
    walk_distance="3",
    ride_distance="12",
    unit="miles",
    pronoun="her",
):
    return QUESTION_TEMPLATE.format(
        **dict(zip("abcdef", names.split())),
        n=walk_distance,
        m=ride_distance,
        u=unit,
        p=pronoun,
    )


def make_benchmark(spark, items):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id bigint, text string")
    )


def pad_with_filler_text(passage):
    return f"{generate_text(0, 3000)} {passage} {generate_text(1, 20)}"


@pytest.mark.parametrize("bitmap_bits", [64, 2**28])
def test_matches_modified_items_only_if_substitutions_are_consistent(
    spark, monkeypatch, bitmap_bits
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", bitmap_bits)
    long_item = generate_text("item", 60)
    arithmetic_item = "12 + 34 = 46, 5 + 6 = 11, 70 + 8 = 78"
    items = [
        make_question(),
        long_item,
        arithmetic_item,
        "name the capital of the moon",
        "too short",
        "Xandor met Ylva near a mill",
    ]
    expected = {
        make_question(): (0, False),
        make_question().upper().replace(" ", "!!\n"): (0, False),
        make_question(
            "Zorblat Quix Zorblat Quix Zorblat Quix", "2.5", "1,400", "km", "his"
        ): (0, True),
        make_question("Tom Sara Tom Sara Tom Sara", "seven", "9").lower(): (0, True),
        make_question("Tom Sara Jim Kate Omar Lucy"): None,
        make_question("Tom Sara Sara Tom Jim Jim"): None,
        " ".join(long_item.split()[20:33]): (1, False),
        " ".join(long_item.split()[20:32]): None,
        arithmetic_item: (2, False),
        "11 + 22 = 33, 1 + 2 = 3, 40 + 5 = 45": None,
        "Name the capital of the moon?": (3, False),
        "name the capital of the sun": None,
        "too short": None,
        "xandor met ylva near a mill": (5, False),
    }
    docs_df = with_conflicting_columns(
        make_documents(spark, [pad_with_filler_text(passage) for passage in expected])
    )
    report = (
        decontamination.contamination_report(
            docs_df, make_benchmark(spark, enumerate(items))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.item_id, row.reparameterised) if row.contaminated else None
        for row in report
    ] == [*expected.values()]
    assert [row.coverage for row in report[:7]] == [
        1,
        1,
        1,
        1,
        0,
        0,
        pytest.approx(13 / 60),
    ]


def get_contamination_results(spark, item, passages):
    docs_df = make_documents(
        spark, [pad_with_filler_text(passage) for passage in passages]
    )
    report = (
        decontamination.contamination_report(
            docs_df, make_benchmark(spark, [(1, item)])
        )
        .orderBy("doc_id")
        .collect()
    )
    return [
        (row.coverage, row.reparameterised) if row.contaminated else None
        for row in report
    ]


def test_matches_multi_token_slots_in_item_or_document(spark):
    template = (
        "{0} drives at {1} {2} and {3} at {4} {2}. Who arrives first, {0} or {3}?"
    )
    short = template.format("Ann", "30", "mph", "Bob", "45")
    long = template.format(
        "Mary Jane Quix",
        "twenty-five",
        "miles per hour",
        "Dr. Zorblat",
        "one hundred and ten",
    )
    metric = template.format("Ylva", "2 thousand", "km/h", "Tom Xandor", "7")
    assert get_contamination_results(spark, short, [short, long, metric]) == [
        (1, False),
        (1, True),
        (1, True),
    ]
    assert get_contamination_results(spark, long, [short, long, metric]) == [
        (1, True),
        (1, False),
        (1, True),
    ]
    assert (
        get_contamination_results(
            spark, long, [f"Exercise {long} Answer", long.lower(), long.title()]
        )
        == [(1, False)] * 3
    )


def test_checks_slot_consistency_across_inserted_tokens(spark):
    template = "{} sells {} a lamp and {} pays {} in cash {} but {} asks {} for change and {} thanks {} warmly"
    item = template.format("Ann", "Bob", "Bob", "Ann", "", "Bob", "Ann", "Ann", "Bob")
    consistent = template.format(
        "Tom", "Eve", "Eve", "Tom", "at once", "Eve", "Tom", "Tom", "Eve"
    )
    inconsistent = template.format(
        "Tom", "Eve", "Eve", "Tom", "at once", "Jim", "Amy", "Amy", "Jim"
    )
    repeated = f"{consistent} {consistent.replace('Tom', 'Jim')}"
    assert get_contamination_results(
        spark, item, [consistent, inconsistent, repeated]
    ) == [(1, True), None, (1, True)]


def test_detects_verbatim_passage_next_to_inconsistent_slots(spark):
    prefix = generate_text("opening", 20)
    (result,) = get_contamination_results(
        spark,
        f"{prefix} {make_question()}",
        [f"{prefix} {make_question('Tom Sara Jim Kate Omar Lucy')}"],
    )
    assert result == (pytest.approx(29 / 50), False)


def test_matches_unsegmented_script_by_character(spark):
    benchmark_df = make_benchmark(
        spark, [(1, "小明有3个苹果，他又买了5个，现在一共有多少个苹果？")]
    )
    modified_text = "练习题小明有12个苹果，他又买了7个，现在一共有多少个苹果？答案如下"
    docs_df = make_documents(spark, [modified_text, "小明有很多朋友"])
    assert [
        row[0]
        for row in decontamination.find_contamination(docs_df, benchmark_df)
        .filter("reparameterised")
        .collect()
    ] == [0]


def test_edge_case_rows_and_duplicate_ids_are_checked_independently(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_question(),
        "clean",
        make_question(),
        make_question(),
        "clean",
    ]
    docs_df = with_conflicting_columns(
        make_documents(
            spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, None, 50, 50, 50]
        )
    )
    benchmark_df = make_benchmark(
        spark,
        [
            (None, make_question()),
            (7, make_question()),
            (7, make_question()),
            (8, None),
            (9, ""),
        ],
    )
    report = decontamination.contamination_report(docs_df, benchmark_df).collect()
    assert Counter((row.doc_id, row.n_items) for row in report if row.contaminated) == {
        (None, 2): 1,
        (50, 2): 2,
    }
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert len(report) == len(texts) and clean_df.columns == docs_df.columns
    assert Counter(row.text for row in clean_df.collect()) == Counter(
        [*EDGE_CASE_TEXTS, "clean", "clean"]
    )


def test_empty_inputs_report_no_contamination(spark):
    assert (
        decontamination.drop_contaminated(
            make_documents(spark, [make_question()]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert decontamination.contamination_report(
        make_documents(spark, []), make_benchmark(spark, [(1, make_question())])
    ).isEmpty()


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_dir
):
    docs, items = (
        read_corpus_table(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    rows_by_id = collect_by_doc_id(queries.benchmark_contamination(spark, medium_dir))
    expected_ids = {
        doc.doc_id
        for doc in docs
        if any(item.text.upper() in doc.text.upper() for item in items)
    }
    assert (
        len(rows_by_id) == len(docs)
        and {doc_id for doc_id, row in rows_by_id.items() if row.contaminated}
        == expected_ids
        != set()
    )


def test_substituted_numbers_extend_match_only_when_aligned_with_item_text(spark):
    item = "Find the mean of 12, 15, 18, 22, 25, 31, 40 and 44"
    numbers = "3, 5, 8, 13, 21, 34, 55 and 89"
    expected = {
        item: (1, False),
        f"Find the mean of {numbers}": (1, True),
        f"Find the mean of {numbers.replace('5,', 'twenty-five,', 1)}": (1, True),
        f"Our buses are lines {numbers}": None,
        f"Find the mean of 1, 2, 4, 6, 7 at home. Our buses are lines {numbers}": None,
    }
    assert get_contamination_results(spark, item, expected) == list(expected.values())
