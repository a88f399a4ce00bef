from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rarecast.llm import quality, queries, text_rules
from rarecast.llm.isolation import IsolationForest, IsolationTree
from rarecast.llm.tables import read_corpus_table
from rarecast.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

FRAGMENTS = st.sampled_from(["a ", "a a a ", "b ", "é#", "\n", "\r", "\x0b", "\xa0"])


def plain_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


def generate_corrupted_text(seed):
    """Generate corrupted text that still passes the rule-based filters."""
    words = generate_text(seed, 60).split()
    variants = [
        " | ".join(words),
        "### ".join(words),
        " ".join(words).upper(),
        " ".join(f"{w} {w}" for w in words),
    ]
    return variants[seed % len(variants)]


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1))
def test_rule_statistics_match_reference(texts):
    stats = text_rules.compute_rule_statistics(
        pa.array(["unused", *texts], pa.large_string())[1:]
    )
    assert list(zip(*map(stats.get, quality.REPORTED_STATISTICS))) == [
        *map(plain_statistics, texts)
    ]


def test_computes_statistics_and_applies_rules_to_edge_case_texts(spark):
    repeated_prefix = "a b c d e " * 2
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 9),
        generate_text(0, 10),
        repeated_prefix + generate_text(1, 40),
        repeated_prefix + generate_text(1, 39),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    rows_by_id = collect_by_doc_id(
        quality.fit(docs_df, make_labels(spark, [])).judge(docs_df)
    )
    assert [rows_by_id[doc_id][1:6] for doc_id in range(len(texts))] == [
        *map(plain_statistics, texts)
    ]
    assert [rows_by_id[doc_id].kept for doc_id in range(len(texts))] == [False] * len(
        EDGE_CASE_TEXTS
    ) + [False, True, True, False]
    assert all(row.base_failed != row.kept for row in rows_by_id.values())


def test_calibrated_forest_drops_unlabelled_corrupted_texts_and_preserves_other_rows(
    spark,
):
    texts = [
        (
            generate_corrupted_text(doc_id // 10)
            if doc_id % 10 == 0
            else generate_text(doc_id, 15 + 7 * (doc_id % 50))
        )
        for doc_id in range(400)
    ]
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*texts, texts[1], texts[1], texts[0]], [*range(400), 1, None, None]
        )
    )
    labels = [(doc_id, int(doc_id % 10 > 0)) for doc_id in range(200)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 1),
    ]
    model = quality.fit(docs_df, with_conflicting_columns(make_labels(spark, labels)))
    filtered_df = model.keep(docs_df)
    assert (
        model.threshold != quality.DEFAULT_THRESHOLD
        and filtered_df.columns == docs_df.columns
    )
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [*[doc_id for doc_id in range(400) if doc_id % 10], 1, None]
    )


def test_predictions_agree_with_holdout_labels(spark, medium_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    predictions_df = quality.fit(docs_df, labels_df.where("doc_id % 2 = 0")).judge(
        docs_df
    )
    holdout_pdf = (
        predictions_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
        .toPandas()
    )
    assert (holdout_pdf.kept == holdout_pdf.quality).groupby(
        holdout_pdf.quality
    ).mean().min() >= 0.9
    assert queries.quality_verdicts(spark, medium_dir).count() == docs_df.count()


def test_empty_input_produces_no_predictions(spark):
    docs_df = make_documents(spark, [])
    assert (
        quality.fit(docs_df, make_labels(spark, [(1, 1)])).judge(docs_df).collect()
        == []
    )


def test_path_length_outside_bounding_box_is_weighted_by_isolation_probability():
    tree = IsolationTree.grow(
        np.array([[0.0], [1.0]], np.float32), np.random.default_rng(0)
    )
    np.testing.assert_allclose(
        tree.path_lengths(np.array([[0.0], [0.5], [4.0]])), [1, 2, 0.75 * 1 + 0.25 * 2]
    )


def test_forest_detects_outlier_in_constant_feature():
    points = np.column_stack([np.random.default_rng(0).normal(size=500), np.zeros(500)])
    inlier_score, outlier_score, off_plane_score = IsolationForest.grow(
        points, 50, 128, 0
    ).scores(np.array([[0, 0], [5, 0], [0, 3]]))
    assert inlier_score < 0.5 and min(outlier_score, off_plane_score) > 0.7


def test_calibrates_threshold_with_few_labels(spark, caplog):
    docs_df = make_documents(
        spark,
        [
            (
                generate_corrupted_text(doc_id // 10)
                if doc_id % 10 == 0
                else generate_text(doc_id, 60)
            )
            for doc_id in range(400)
        ],
    )
    labels = [(doc_id, 0) for doc_id in range(0, 200, 10)] + [
        (doc_id, 1) for doc_id in range(1, 10)
    ]
    filtered_df = (
        quality.fit(docs_df, make_labels(spark, labels))
        .keep(docs_df)
        .where("doc_id < 200")
    )
    assert set(collect_by_doc_id(filtered_df)) == {
        doc_id for doc_id in range(200) if doc_id % 10
    }
    assert "Only 9 good labelled documents" in caplog.text


def test_single_mislabelled_document_does_not_filter_out_corpus(spark):
    docs_df = make_documents(
        spark, [generate_text(doc_id, 60) for doc_id in range(200)]
    )
    assert (
        quality.fit(docs_df, make_labels(spark, [(0, 0)])).keep(docs_df).count() >= 190
    )
