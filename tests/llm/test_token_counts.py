import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rarecast.llm import queries, token_counts
from rarecast.llm.tables import read_corpus_table
from rarecast.llm.vocabularies import read_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u0301'sΣİà9!",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'LL",
    "ing",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5)).map("".join),
    min_size=1,
)


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def counter_and_library(request):
    spec = read_tokenizer(request.param)
    return token_counts.TokenCounter(spec), Tokenizer.from_str(spec)


def count_reference_tokens(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert (
        token_counts.count_merges(
            list("abc"), {("a", "b"): 1, ("b", "c"): 0, ("ab", "c"): 2}
        )
        == 1
    )
    assert token_counts.count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert token_counts.count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert token_counts.count_merges([], {}) == 0


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_token_counts_match_reference_tokenizer(counter_and_library, texts):
    counter, tokenizer = counter_and_library
    actual = counter.count(pa.array(["unused", *texts], pa.large_string())[1:])
    assert actual.tolist() == [
        count_reference_tokens(tokenizer, text) for text in texts
    ]


def test_count_tokens_handles_edge_case_rows(spark):
    spec = read_tokenizer(queries.COUNTING_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]
    tokenizer = Tokenizer.from_str(spec)
    actual = token_counts.count_tokens(
        with_conflicting_columns(make_documents(spark, texts, ids)), spec
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()), count_reference_tokens(tokenizer, text))
        for doc_id, text in zip(ids, texts)
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(make_documents(spark, []), spec).collect() == []


def test_query_flags_documents_over_sequence_limit(spark, small_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.COUNTING_TOKENIZER))
    docs_df = read_corpus_table(spark, small_dir, "documents")
    rows = (
        queries.document_token_counts(spark, small_dir)
        .join(docs_df, "doc_id")
        .collect()
    )
    assert [row.n_tokens for row in rows] == [
        count_reference_tokens(tokenizer, row.text) for row in rows
    ]
    assert {(row.over_limit, row.n_tokens > 2048) for row in rows} == {
        (True, True),
        (False, False),
    }


def test_rejects_non_byte_level_tokenizer():
    spec = json.loads(read_tokenizer(queries.COUNTING_TOKENIZER))
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.TokenCounter(json.dumps(spec | {"pre_tokenizer": None}))
