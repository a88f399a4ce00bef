"""Count BPE tokens without materialising them: a word's token count is its symbol count minus its merge count.

The tokenizer's own normaliser and pre-tokeniser split text into words. Merges are applied in this module, and
each worker caches its per-word counts. Counting requires no shuffle.
"""

import json
import re
from collections.abc import Iterator, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rarecast.llm import batches
from rarecast.llm.batches import BoundedCache, Words
from rarecast.llm.tables import select_ids_and_texts
from rarecast.runtime import broadcast_with_code

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, using a byte-level BPE ``tokenizers`` file.

    No BOS or EOS token is added, and a special token that appears in a text counts as one token. Null texts are
    treated as empty. Duplicate rows and rows with a null id are counted normally. Other columns are ignored.
    """
    counter = broadcast_with_code(docs.sparkSession, TokenCounter(tokenizer_json))

    def count_partition_tokens(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches.iter_batch_slices(record_batches):
            columns = [
                batch["doc_id"],
                pc.binary_length(texts),
                counter.value.count(texts),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens"])

    return select_ids_and_texts(docs).mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return their count. Mutates ``symbols``.

    Symbols form a linked list ending in an empty sentinel. A heap entry is stale if its pair has since changed.
    """
    get_rank = ranks.get
    heap = [
        (rank, i)
        for i, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    symbols.append("")
    prev_indices = list(range(-1, len(symbols)))
    next_indices = [*range(1, len(symbols)), -1]
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_idx = prev_indices[left]
        next_idx = next_indices[right]
        next_indices[left], prev_indices[next_idx] = next_idx, left
        n_merges += 1
        if (rank := get_rank((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := get_rank((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens per text. Caches are created lazily on the worker, so they are never serialised."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        last_step = (spec["pre_tokenizer"] or {}).get(
            "pretokenizers", [spec["pre_tokenizer"] or {}]
        )[-1]
        if (
            (model["type"], last_step.get("type"), last_step.get("add_prefix_space"))
            != ("BPE", "ByteLevel", False)
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
            or any(re.search(r"\s", token["content"]) for token in added_tokens)
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model["end_of_word_suffix"] or ""
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._text_steps_json = json.dumps(
            spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )

    def count(self, texts: pa.LargeStringArray) -> np.ndarray:
        chunks = _split_into_chunks(texts)
        counts = map(
            self._chunk_counts.__getitem__, batches.to_python_list(chunks.vocabulary)
        )
        return chunks.total(np.fromiter(counts, np.int64))

    @cached_property
    def _chunk_counts(self) -> BoundedCache:
        preprocessor = Tokenizer.from_str(self._text_steps_json)
        normalise = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str
        word_counts = BoundedCache(self._count_word)

        def count_chunk_tokens(chunk: str) -> int:
            parts = self._special.split(chunk)
            return (
                len(parts)
                - 1
                + sum(
                    [
                        word_counts[word]
                        for part in parts
                        for word, _ in pre_tokenize(normalise(part))
                    ]
                )
            )

        return BoundedCache(count_chunk_tokens)

    def _count_word(self, word: str) -> int:
        return len(word) - count_merges(
            [*word[:-1], word[-1] + self._word_end], self._ranks
        )


def _split_into_chunks(texts: pa.LargeStringArray) -> Words:
    data, offsets = batches.utf8_bytes(texts)
    bounds = batches.chunk_bounds(data, offsets)
    chunks = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return Words.from_lists(
        pa.LargeListArray.from_arrays(np.searchsorted(bounds, offsets), chunks)
    )
