"""Count each shingle set's private segments, which are those that occur in no other set.

This is the only stage of the similarity join that shuffles data for every segment in the corpus, so signatures
are batched into arrays and truncated to 32 bits within their bucket. A signature collision only makes a segment
appear shared, which adds work downstream but never drops a link.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rarecast.functions.arrays import flatten_lists, mix_hash64, to_list_array
from rarecast.llm import batches, shingles
from rarecast.llm.shingles import Partitioning

SEGMENTS_PER_BUCKET = 1_000_000

_SHARED = 0
_BUCKET_SCHEMA = "band bigint, part bigint, keys array<bigint>, numbers array<int>"


def count_private_segments(
    texts: DataFrame, width: int, partitioning: Partitioning, max_band_size: int
) -> DataFrame:
    """Return ``key`` (the first half of a set's fingerprint), ``band`` and ``n_private``. Duplicates count as one set.

    ``max_band_size`` is the largest number of segments in any band, and determines the number of buckets per band.
    """
    n_parts = max_band_size // SEGMENTS_PER_BUCKET + 1

    def assign_buckets(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch_texts in batches.iter_batch_slices(rows):
            yield _bucket_segments(
                shingles.build_shingle_sets(batch_texts, width), partitioning, n_parts
            )

    def count_in_bucket(
        bucket: tuple[pa.Scalar, ...], rows: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = _count_private_signatures(rows)
        yield _build_bucket_batch(
            bucket[0].as_py() * n_parts + keys % n_parts, n_parts, keys, counts
        )

    by_signature = texts.select("text").mapInArrow(assign_buckets, _BUCKET_SCHEMA)
    by_key = by_signature.groupBy("band", "part").applyInArrow(
        count_in_bucket, _BUCKET_SCHEMA
    )
    return by_key.groupBy("band", "part").applyInArrow(
        _sum_counts_by_key, "key bigint, band bigint, n_private bigint"
    )


def _bucket_segments(
    sets: list[np.ndarray], partitioning: Partitioning, n_parts: int
) -> pa.RecordBatch:
    """Range-partition each band's segments into buckets, so a set's key repeats in runs that compress well."""
    placements = partitioning.place(shingles.get_set_sizes(sets))
    segments = shingles.build_segments(sets, placements)
    unique_indices, keys = _deduplicate_signatures(
        segments.signature,
        shingles.compute_fingerprints(sets)[0][placements.owner][segments.placement],
    )
    placement_indices = segments.placement[unique_indices]
    signatures = mix_hash64(segments.signature[unique_indices])
    within_segment = (signatures >> np.uint64(32)).astype(np.int64) * n_parts >> 32
    part_ids = (
        segments.number[unique_indices] * n_parts + within_segment
    ) // placements.n_segments[placement_indices]
    return _build_bucket_batch(
        placements.band[placement_indices] * n_parts + part_ids,
        n_parts,
        keys,
        signatures,
    )


def _build_bucket_batch(
    bucket: np.ndarray, n_parts: int, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Build one row per bucket, with its keys and the low 32 bits of each corresponding value."""
    order = np.argsort(bucket, kind="stable")
    buckets, sizes = np.unique(bucket, return_counts=True)
    arrays = [
        to_list_array(keys[order], sizes),
        to_list_array(values[order].astype(np.int32), sizes),
    ]
    return pa.record_batch(
        [*np.divmod(buckets, n_parts), *arrays], ["band", "part", "keys", "numbers"]
    )


def _deduplicate_signatures(
    signatures: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index and key per signature, in input order. The key is ``_SHARED`` if several sets share it."""
    order = np.argsort(signatures)
    starts = np.flatnonzero(batches.run_start_mask(signatures[order]))
    min_keys = np.minimum.reduceat(keys[order], starts)
    max_keys = np.maximum.reduceat(keys[order], starts)
    owner_keys = np.empty_like(keys)
    owner_keys[order[starts]] = np.where(min_keys == max_keys, min_keys, _SHARED)
    unique_indices = np.sort(order[starts])
    return unique_indices, owner_keys[unique_indices]


def _count_private_signatures(
    rows: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Count private signatures per key, merging incrementally so duplicates across batches use no extra memory."""
    entries, n_unmerged = [], 0
    for batch in rows:
        entries.append((flatten_lists(batch["numbers"]), flatten_lists(batch["keys"])))
        n_unmerged += len(entries[-1][0])
        if n_unmerged > 2 * SEGMENTS_PER_BUCKET:
            entries, n_unmerged = [_merge_entries(entries)], 0
    _, owner_keys = _merge_entries(entries)
    return np.unique(owner_keys[owner_keys != _SHARED], return_counts=True)


def _sum_counts_by_key(bucket: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Sum counts by key. A key has at most one count per segment, so key buckets are no larger than signature buckets."""
    keys, key_indices = np.unique(flatten_lists(rows["keys"]), return_inverse=True)
    totals = np.bincount(key_indices, flatten_lists(rows["numbers"])).astype(np.int64)
    return pa.table(
        {"key": keys, "band": pa.repeat(bucket[0], len(keys)), "n_private": totals}
    )


def _merge_entries(
    entries: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    signatures, keys = map(np.concatenate, zip(*entries))
    unique_indices, owner_keys = _deduplicate_signatures(signatures, keys)
    return signatures[unique_indices], owner_keys
