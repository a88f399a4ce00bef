"""Helpers for building small test corpora. All texts, names, addresses and credentials in these tests are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from rarecast.runtime import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "counts features good kept key key_rest band set_id signature shingles n_shingles component_id n_rows stays "
    "text_hash replacements row spans term entity doc item_id start length piece ids offset serial n_tokens score "
    "payload digest capture original folder own notice licence origin"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\u00a0b\u2003c\x1cd\x85e f",
    "ÀÉÎ İstanbul ΟΔΥΣΣΕΥΣ straße ǅ e\u0301",
    "😀 𝒳 \U000e0041\U0003fffd 漢字かな \x00 \ufffd \uffff",
    "x" * 30_000,
    "7" * 30_000,
    " " * 30_000 + "end",
    "\n".join(["the same line again"] * 3000),
]


def make_documents(spark, texts, ids=None, lang=None):
    ids = range(len(texts)) if ids is None else ids
    langs = [None] * len(texts) if lang is None else lang
    rows = [
        (doc_id, text, lang_code, "src", len(text or ""))
        for doc_id, text, lang_code in zip(ids, texts, langs, strict=True)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    """Add any missing CONFLICTING_COLUMNS, plus a dotted column name that breaks unquoted column references."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def generate_text(
    seed,
    n_words,
    syllables=(
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "tar",
        "ven",
        "dor",
        "pli",
        "ush",
        "bre",
        "go",
    ),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
