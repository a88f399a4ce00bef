import zlib
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rarecast.llm import bin_search, packing, queries
from rarecast.llm.tables import read_corpus_table
from rarecast.llm.token_ids import Encoder
from rarecast.llm.vocabularies import read_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.llm.test_token_counts import TEXTS


@pytest.fixture(scope="module")
def spec():
    return read_tokenizer(queries.PACKING_TOKENIZER)


@pytest.fixture(
    scope="module", params=[queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def encoder_and_library(request):
    return Encoder(read_tokenizer(request.param)), Tokenizer.from_str(
        read_tokenizer(request.param)
    )


def compute_reference_chunks(spec, docs_df):
    tokenizer = Tokenizer.from_str(spec)
    for doc in docs_df.collect():
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        start = 0
        chunk_index = 0
        while start < len(ids):
            length = (len(ids) - start) % 2048 or 2048
            yield doc.doc_id, chunk_index, start, length, zlib.crc32(
                np.array(ids[start : start + length], "<u4")
            )
            start = start + length
            chunk_index = chunk_index + 1


def assert_contiguous(rows, capacity):
    end_offsets = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_token_ids_match_reference_tokenizer(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    actual = [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.large_string()))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_local_search_uses_fewer_bins_than_best_fit_decreasing():
    sizes = [4, 4, 3, 3, 3, 3]
    assert len(bin_search.best_fit_decreasing(sizes, 10)) == 3
    assert [
        sorted(sizes[item] for item in items) for items in bin_search.pack(sizes, 10)
    ] == [[3, 3, 4]] * 2


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(8, 17), max_size=25))
def test_local_search_reaches_lower_bound_or_local_optimum(sizes):
    bins = bin_search.pack(sizes, 30)
    sizes_by_bin = [[sizes[item] for item in items] for items in bins]
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(sum(item_sizes) <= 30 for item_sizes in sizes_by_bin) and len(
        bins
    ) <= len(bin_search.best_fit_decreasing(sizes, 30))
    if len(bins) > -(-sum(sizes) // 30):
        for source, target in permutations(sizes_by_bin, 2):
            source_sums, target_sums = (
                {
                    sum(subset)
                    for n in range(3)
                    for subset in combinations(item_sizes, n)
                }
                for item_sizes in (source, target)
            )
            deltas = {
                source_sum - target_sum
                for source_sum in source_sums
                for target_sum in target_sums
                if source_sum > target_sum
            }
            assert not [
                delta for delta in deltas if sum(source) < sum(target) + delta <= 30
            ]


def test_query_packs_all_chunks_into_near_minimum_sequence_count(
    spark, medium_dir, spec
):
    rows = queries.packed_pieces(spark, medium_dir).collect()
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    assert Counter(row[:5] for row in rows) == Counter(
        compute_reference_chunks(spec, docs_df)
    )
    assert assert_contiguous(rows, 2048) <= sum(row.length for row in rows) / 2048 + 2


def test_packs_all_edge_case_rows(spark, spec):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 2047,
        " a" * 2048,
        " a" * 4095,
        "a<|endoftext|>b",
        "twice",
        "twice",
        "no id",
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    )
    rows = queries.build_packing_plan(docs_df).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        compute_reference_chunks(spec, docs_df)
    )
    assert_contiguous(rows, 2048)
    assert queries.build_packing_plan(docs_df.limit(0)).collect() == []


def test_sequences_from_multiple_shards_decode_to_original_texts(spark, spec):
    texts = [f"text {doc_id}" + " more" * (doc_id % 9) for doc_id in range(300)]
    tokenizer = Tokenizer.from_str(spec)
    packed_df = packing.place(
        packing.split_into_pieces(make_documents(spark, texts), spec, 16),
        16,
        shard_size=40,
    )
    decoded_texts = {}
    for sequence in packing.assemble_sequences(packed_df).collect():
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        decoded_texts |= {
            doc_id: tokenizer.decode(ids[:-1].tolist())
            for doc_id, ids in zip(sequence.doc_ids, chunks)
        }
    assert decoded_texts == dict(enumerate(texts))
    assert_contiguous(packed_df.collect(), 16)
