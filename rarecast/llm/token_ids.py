"""Encode texts to the same token ids as ``tokenizers``, using ``tiktoken`` as a fast path where they agree.

``tiktoken`` is several times faster. It gives identical ids for plain byte-level BPE models whose ids follow merge
order and whose tokens all encode to themselves. Other models fall back to ``tokenizers``, as do texts containing a
special token, a character too new for some regex engines, or a run long enough to make ``tiktoken`` slow.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from rarecast.llm import batches

# The byte-level pre-tokeniser's split regex, and the bytes that it maps to themselves.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_UNKNOWN_CHARACTER = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]"
_LONG_RUN_BYTES = 1000


class Encoder:
    """Encodes texts as token ids. Tokenizers are created lazily on the worker, so they are never serialised."""

    def __init__(self, tokenizer_json: str) -> None:
        self._json = tokenizer_json
        spec = json.loads(tokenizer_json)
        self._ranks = _get_tiktoken_ranks(spec, Tokenizer.from_str(tokenizer_json))
        special_patterns = [
            re.escape(token["content"]) for token in spec["added_tokens"]
        ]
        self._unusual = "|".join([_UNKNOWN_CHARACTER, *special_patterns])

    def encode(self, texts: pa.LargeStringArray) -> Iterator[np.ndarray]:
        """Yield each text's token ids as ``uint32``, without adding special tokens, truncating or padding."""
        fallback_mask = np.array(pc.match_substring_regex(texts, self._unusual))
        fallback_mask[_find_texts_with_long_runs(texts)] = True
        for text, needs_fallback in zip(batches.to_python_list(texts), fallback_mask):
            if needs_fallback or not self._ranks:
                yield np.array(
                    self._library.encode(text, add_special_tokens=False).ids, np.uint32
                )
            else:
                yield self._fast.encode_to_numpy(text, disallowed_special=())

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bytes",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def _find_texts_with_long_runs(texts: pa.LargeStringArray) -> np.ndarray:
    data, offsets = batches.utf8_bytes(texts)
    bounds = batches.chunk_bounds(data, offsets)
    return (
        np.searchsorted(
            offsets, bounds[:-1][np.diff(bounds) > _LONG_RUN_BYTES], side="right"
        )
        - 1
    )


def _get_tiktoken_ranks(spec: dict, tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Convert the vocabulary to ``tiktoken`` mergeable ranks, or return None if the token ids could differ."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    settings = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("add_prefix_space"),
        pre_tokenizer.get("use_regex"),
    )
    if spec["normalizer"] or settings != ("BPE", "ByteLevel", False, True):
        return None
    vocabulary = model["vocab"]
    merged_ids = [
        vocabulary.get("".join(pair).replace(" ", ""), -1) for pair in model["merges"]
    ]
    encodes_to_self = (
        [part.value for part in tokenizer.model.tokenize(token)] == [token]
        for token in vocabulary
    )
    if merged_ids != sorted(set(merged_ids)) or not all(encodes_to_self):
        return None
    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
    }
