"""Predefined queries on the corpus tables. Each takes ``(spark, data_dir)`` and processes its entire table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, substring_index

from rarecast.llm import (
    decontamination,
    identifiers,
    jaccard_join,
    language,
    packing,
    quality,
    revisits,
    sanitisation,
    secret_scan,
    spans,
    token_counts,
    warc,
)
from rarecast.llm.tables import read_corpus_table
from rarecast.llm.vocabularies import read_tokenizer
from rarecast.runtime import new_scratch_dir

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the isolation forest."""
    docs = _read_documents(spark, data_dir)
    return quality.fit(docs, read_corpus_table(spark, data_dir, "labels")).judge(docs)


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC archives in the new directory ``output`` and return record metadata."""
    output = output or new_scratch_dir(spark, "archives")
    captures = revisits.pages_to_captures(
        read_corpus_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    revisits.write_deduplicated(captures, output)
    return revisits.resolve_revisits(warc.read_records(spark, output)).select(
        col("capture_id").alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original_capture_id").alias("refers_to"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the training sequence length."""
    counts = token_counts.count_tokens(
        _read_documents(spark, data_dir),
        read_tokenizer(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > packing.SEQUENCE_LENGTH)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return jaccard_join.find_near_duplicate_groups(_read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of personal data (PII) and of terms that could disclose it."""
    doc_spans = sanitisation.find_personal_data(_read_documents(spark, data_dir))
    return doc_spans.select(
        "doc_id",
        *spans.summary_columns(
            col("spans"), [kind.name for kind in identifiers.ENTITY_KINDS]
        )
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of keys, tokens and passwords in each document."""
    doc_spans = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return doc_spans.select(
        "doc_id", *spans.summary_columns(col("spans"), secret_scan.BASE_KINDS)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        _read_documents(spark, data_dir), benchmark
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents when fitting the profiles."""
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(_read_documents(spark, data_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split ``docs`` into pieces and assign them to sequences, replacing their token ids with a checksum."""
    pieces = packing.split_into_pieces(
        docs, read_tokenizer(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.place(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
