"""Array helpers for the texts that one task receives as Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rarecast.functions.arrays import ODD_MULTIPLIER

SLICE_BYTES = 4 * 2**20
CACHE_MAX_ENTRIES = 750_000
CACHE_MAX_KEY_LENGTH = 48

# Whether a byte can be the last one of a white-space character in UTF-8. U+3000 is the highest such character.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def iter_batch_slices(
    batches: Iterator[pa.RecordBatch], n_bytes: int | None = None
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Runs of whole rows as ``slices`` cuts their ``text``, each beside its texts with null as empty."""
    for batch in batches:
        yield from (
            (batch.slice(start, len(texts)), texts)
            for start, texts in iter_text_slices(batch["text"], n_bytes)
        )
    _release_memory()


def iter_text_slices(
    texts: pa.Array, n_bytes: int | None = None
) -> Iterator[tuple[int, pa.Array]]:
    """Runs of about ``n_bytes``, or else ``SLICE_BYTES``, which bounds working memory. No text is cut."""
    texts = texts.fill_null("").cast(pa.large_string())
    for start, end in split_by_weight(
        pc.binary_length(texts).to_numpy(), n_bytes or SLICE_BYTES
    ):
        yield start, texts[start:end]


def _release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and would hold it through later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Start and end of consecutive runs of rows that weigh at most ``limit``, but for their last row."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return zip(starts, [*starts[1:], len(weights)])


def utf8_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets that delimit each text. Nothing is copied."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The texts' offsets, and each space or line end after a visible character. No byte-pair token spans one."""
    gaps = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    return sorted_distinct(
        np.concatenate([gaps[~_IS_WHITESPACE_END_BYTE[data[gaps - 1]]], offsets])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run, which is 0 for an empty one."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(strings.cast(pa.large_binary()))),
        np.uint64,
    )


def to_python_list(strings: pa.Array) -> list:
    """The same as ``to_pylist``, several times faster."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, in the order of their first elements."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= ODD_MULTIPLIER
        combined += hashes[shift : shift + count]
    return combined


@dataclass(frozen=True)
class Words:
    """The words of several texts. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Whatever depends on the word alone is computed once for each entry of the vocabulary.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Take the non-empty strings of each list."""
        strings = lists.flatten()
        filled = pc.binary_length(strings).to_numpy() > 0
        encoded = strings.filter(filled).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(filled)[lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, per_entry: pa.Array | np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of a number that is given for each entry of the vocabulary."""
        return run_sums(np.asarray(per_entry)[self.codes], self.offsets)

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word by its entry's run of ``values``. Return the result and the offsets of the texts in it."""
        lengths = np.diff(offsets)[self.codes]
        return (
            values[concat_ranges(offsets[self.codes], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )

    def window_starts(self, width: int) -> np.ndarray:
        """The positions at which ``width`` words of the same text begin."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


class BoundedCache(dict):
    """A function of a string that remembers its results for short strings, and starts afresh when it is full."""

    def __init__(self, compute: Callable[[str], object]) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> object:
        value = self.compute(key)
        if len(key) <= CACHE_MAX_KEY_LENGTH:
            if len(self) >= CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value
