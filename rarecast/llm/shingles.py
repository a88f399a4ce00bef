"""Build word shingle sets and partition them into segments for the similarity join."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rarecast.functions.arrays import mix_hash64
from rarecast.llm import batches
from rarecast.llm.batches import Words


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    offsets = batches.lengths_to_offsets(padded_counts)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[batches.concat_ranges(offsets[:-1], words.counts)] = batches.hash_strings(
        words.vocabulary
    )[words.codes]
    shingles = mix_hash64(batches.hash_windows(padded, width)).view(np.int64)
    counts = np.maximum(padded_counts - width + 1, 0)
    return [
        batches.sorted_distinct(shingles[start : start + count])
        for start, count in zip(offsets, counts)
    ]


def compute_fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    """Return a 128-bit hash of each set, as two rows of 64-bit halves."""
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
        .reshape(-1, 2)
        .T
    )


class Placements(NamedTuple):
    """One entry per (set, size band) in which the set can be the smaller or larger side of a similar pair."""

    owner: np.ndarray
    band: np.ndarray
    n_segments: np.ndarray
    max_distance: np.ndarray


class Segments(NamedTuple):
    """One entry per segment of each placement, plus the flattened shingles and their segment indices."""

    placement: np.ndarray
    number: np.ndarray
    signature: np.ndarray
    shingles: np.ndarray
    segment_of_shingle: np.ndarray


@dataclass(frozen=True)
class Partitioning:
    """Partitions the shingle hash space into segments, separately for each band of set sizes.

    Band ``b`` covers sizes in ``(2 ** (b - 1), 2 ** b]``. Two sets are compared in the band of the larger one.
    A band has more segments than the maximum distance between similar sets, so a set can choose which to probe.
    """

    min_percent: int

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes meet the similarity threshold."""
        return (
            (size + other_size) * (100 - self.min_percent) // (100 + self.min_percent)
        )

    @staticmethod
    def band(size: np.ndarray) -> np.ndarray:
        return np.frexp(size - 1)[1].astype(np.int64)

    def place(self, sizes: np.ndarray) -> Placements:
        """Assign each set to its own band and to every band that could hold a larger match. Skip empty sets."""
        max_match_size = sizes * 100 // self.min_percent
        n_bands = np.where(
            sizes > 0, self.band(max_match_size) - self.band(sizes) + 1, 0
        )
        set_idx = np.repeat(np.arange(len(sizes)), n_bands)
        band = batches.concat_ranges(self.band(sizes), n_bands)
        n_segments = self.max_distance(2**band, 2**band) * 6 // 5 + 2
        distance = self.max_distance(
            sizes[set_idx], np.minimum(max_match_size[set_idx], 2**band)
        )
        return Placements(set_idx, band, n_segments, distance)


def build_segments(sets: list[np.ndarray], placements: Placements) -> Segments:
    """Split each placement's set into segments and compute their signatures.

    A signature is hash(band, segment) plus the sum of the segment's shingles, so a shingle can be removed by
    subtracting it.
    """
    placed_sets = [sets[set_idx] for set_idx in placements.owner]
    sizes = [len(shingle_set) for shingle_set in placed_sets]
    offsets = batches.lengths_to_offsets(placements.n_segments)
    shingles = np.concatenate([np.zeros(0, np.int64), *placed_sets])
    local_segment_idx = (shingles & 0xFFFFFFFF) * np.repeat(
        placements.n_segments, sizes
    ) >> 32
    segment_of_shingle = np.repeat(offsets[:-1], sizes) + local_segment_idx
    placement_idx = batches.offsets_to_parent_indices(offsets)
    segment_number = np.arange(offsets[-1]) - offsets[placement_idx]
    signature = mix_hash64(placements.band[placement_idx] << 32 | segment_number).view(
        np.int64
    )
    np.add.at(signature, segment_of_shingle, shingles)
    return Segments(
        placement_idx, segment_number, signature, shingles, segment_of_shingle
    )


def get_set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64)
