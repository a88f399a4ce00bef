from collections import Counter

import corpus_pipeline
from rarecast.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("item", 25)


def write_tables(spark, data_dir, docs_df):
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in range(63)]
    create_small_dataframe(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(str(data_dir / "labels.parquet"))
    create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = [(doc_id, generate_text(doc_id, 100 + doc_id)) for doc_id in range(60)]
    # These texts are deliberately corrupted, and the email address below is synthetic.
    low_quality_docs = [
        (doc_id, generate_text(doc_id, 50).replace(" ", "$$$ "))
        for doc_id in range(60, 66)
    ] + list(enumerate(EDGE_CASE_TEXTS, 200))
    duplicate_docs = [
        (70, clean_docs[0][1]),
        (71, clean_docs[1][1] + " and more"),
        clean_docs[2],
    ]
    contaminated_doc = (80, f"{generate_text(80, 200)} {BENCHMARK_ITEM}")
    pii_doc = (90, f"{generate_text(90, 3000)} ann@mail.example")
    null_id_doc = (None, generate_text("nameless", 40))
    ids, texts = zip(
        *clean_docs,
        *low_quality_docs,
        *duplicate_docs,
        contaminated_doc,
        pii_doc,
        null_id_doc,
    )
    docs_df = with_conflicting_columns(make_documents(spark, texts, ids))
    write_tables(spark, tmp_path, docs_df)

    chunks_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    expected = {
        "quality_rules": [
            *clean_docs,
            null_id_doc,
            pii_doc,
            contaminated_doc,
            *duplicate_docs,
        ],
        "near_duplicates": [*clean_docs, null_id_doc, pii_doc, contaminated_doc],
        "decontamination": [*clean_docs, null_id_doc, pii_doc],
        "personal_data": [
            *clean_docs,
            null_id_doc,
            (90, f"{generate_text(90, 3000)} [EMAIL]"),
        ],
    }
    for stage, expected_rows in expected.items():
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage))
        assert stage_df.dtypes == docs_df.dtypes
        assert Counter(
            (*row[:2], row.n_chars) for row in stage_df.collect()
        ) == Counter((*r, len(r[1])) for r in expected_rows)
    assert {row.doc_id for row in chunks_df.collect()} == {
        doc_id for doc_id, _ in expected["personal_data"]
    }


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    write_tables(spark, tmp_path, make_documents(spark, []))
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert chunks_df.collect() == [] and "sequence_id" in chunks_df.columns
