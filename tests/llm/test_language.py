import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from rarecast.llm import language, queries
from rarecast.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "né"),
    "bb": ("stra", "ko", "ül", "mi"),
    "cc": ("да", "не", "ми", "𝒳"),
}


def build_reference_profile(texts, profile_size):
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]


def test_predictions_match_reference_out_of_place_distance(spark):
    profile_size = 30
    train_texts = {
        lang: [generate_text(seed, 40, syllables) for seed in range(3)]
        for lang, syllables in SYLLABLES.items()
    }
    rows = [(lang, text) for lang, texts in train_texts.items() for text in texts]
    model = language.fit(
        make_documents(
            spark, [text for _, text in rows], lang=[lang for lang, _ in rows]
        ),
        profile_size,
    )
    profiles = {
        lang: build_reference_profile(texts, profile_size)
        for lang, texts in train_texts.items()
    }
    texts = [
        generate_text(9, n, syllables).title().replace(" ", ", 4 ")
        for syllables in SYLLABLES.values()
        for n in (1, 5, 200)
    ] + ["qq"]
    expected = []
    for doc_id, text in enumerate(texts):
        doc_profile = build_reference_profile([text], profile_size)
        distance, lang = min(
            (
                sum(
                    (
                        abs(lang_profile.index(ngram) - rank)
                        if ngram in lang_profile
                        else profile_size
                    )
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_profile in profiles.items()
        )
        expected.append(
            (
                doc_id,
                lang,
                pytest.approx(1 - distance / (profile_size * len(doc_profile))),
            )
        )
    assert (
        collect_sorted_tuples(model.predict(make_documents(spark, texts))) == expected
    )


def test_edge_case_rows_are_undetermined_only_without_letters(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "12 ½ !"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    docs_df = with_conflicting_columns(
        make_documents(
            spark, texts, ids, ["empty", None, None, *["aa"] * (len(texts) - 3)]
        )
    )
    predictions = language.fit(docs_df).predict(docs_df).collect()
    expected = [
        (doc_id, "aa" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in zip(ids, texts)
    ]
    assert Counter(row[:2] for row in predictions) == Counter(expected)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_predicts_undetermined_without_labelled_data(spark):
    model = language.fit(make_documents(spark, ["no label"]))
    assert collect_sorted_tuples(
        model.predict(make_documents(spark, ["some text"]))
    ) == [(0, "und", 0.0)]
    assert model.predict(make_documents(spark, [])).collect() == []


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.fit(
            make_documents(spark, [generate_text(0, 50)] * 3, lang=["a", "b", "c"]),
            10,
            max_languages=2,
        )


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    predictions_df = queries.predicted_languages(spark, medium_dir)
    joined_pdf = predictions_df.join(docs_df, "doc_id").toPandas()
    assert list(joined_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in joined_pdf.doc_id
    ]
    assert (joined_pdf.lang_pred == joined_pdf.lang)[joined_pdf.held_out].mean() > 0.98
    corrupted_lang = when(
        col("doc_id").isin(joined_pdf.doc_id[joined_pdf.held_out].tolist()), "xx"
    ).otherwise(col("lang"))
    docs_df.withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_tuples(
        queries.predicted_languages(spark, str(tmp_path))
    ) == collect_sorted_tuples(predictions_df)
