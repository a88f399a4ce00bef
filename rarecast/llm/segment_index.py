"""Inverted index construction and probe selection for the set similarity join (Deng et al., 2015).

Each set is indexed by its segments and by their 1-deletion variants (the segment minus one shingle). It probes for
candidates up to its own size in at most two steps per segment: the first finds sets with an identical segment, and
the second finds sets whose segment differs by one shingle. A set missed by all ``n`` steps differs in at least ``n``
shingles, so one step more than the maximum distance finds every match. Surplus steps are skipped, starting with
those that have the longest posting lists.

Segments with at most one shingle have no second step, as it would probe the empty segment, which too many sets share.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, dense_rank, desc, when

from rarecast.functions.shapes import explode_records
from rarecast.llm import batches, shingles
from rarecast.llm.shingles import Partitioning
from rarecast.runtime import checkpoint

SHINGLES_PER_BATCH = 200_000

_ENTRY_SCHEMA = "set_id bigint, signature bigint, deleted boolean, segment bigint, n_steps bigint, n_spare bigint"


def build_postings(sets: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Build postings for ``sets`` (``set_id``, ``shingles``), keeping signatures that can yield a candidate pair.

    A posting has ``set_id``, ``signature``, ``deleted`` (whether a shingle was removed), ``segment`` and that
    segment's ``n_steps``. In the set's own band, ``n_spare`` is the number of steps that the set may skip.
    ``n_whole`` and ``n_deleted`` are the lengths of the signature's exact and 1-deletion posting lists, and
    ``first_set`` is the smallest ``set_id`` across both.
    """

    def generate_entries(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            sizes = pc.list_value_length(batch["shingles"]).to_numpy()
            for start, end in batches.split_by_weight(sizes, SHINGLES_PER_BATCH):
                yield _build_index_entries(batch[start:end], partitioning)

    entries = sets.select("set_id", "shingles").mapInArrow(
        generate_entries, _ENTRY_SCHEMA
    )
    signature_stats = entries.groupBy("signature").agg(
        count_if(~col("deleted")).alias("n_whole"),
        count_if("deleted").alias("n_deleted"),
        F.min("set_id").alias("first_set"),
        bool_or(col("n_spare").isNotNull()).alias("has_prober"),
    )
    shared_signatures = checkpoint(
        signature_stats.filter(
            "has_prober AND n_whole > 0 AND n_whole + n_deleted > 1"
        ).drop("has_prober")
    )
    return checkpoint(entries.join(shared_signatures, "signature"))


def select_cheapest_probes(postings: DataFrame) -> DataFrame:
    """Select the posting lists (``signature``, ``deleted``) that each ``set_id`` must probe, with their ``first_set``.

    Steps without postings yield no candidates and count as zero-cost probes. The cost of a second step includes that
    of the first, so the second is always skipped before the first.
    """
    deleted = col("deleted")
    n_whole = col("n_whole")
    exact_probe = {
        "step": 1,
        "in_deleted": False,
        "cost": when(deleted, 0).otherwise(n_whole - 1),
    }
    near_probe = {
        "step": 2,
        "in_deleted": ~deleted,
        "cost": when(deleted, n_whole).otherwise(col("n_deleted")),
    }
    own_band = postings.filter("n_spare IS NOT NULL").repartition("set_id")
    probes = own_band.select("*", explode_records([exact_probe, near_probe])).filter(
        "step <= n_steps AND (step = 2 OR cost > 0)"
    )
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("set_id", "segment").orderBy("step")
    )
    cost_desc_window = Window.partitionBy("set_id").orderBy(
        desc("price"), desc("step"), "segment"
    )
    ranked = probes.withColumn("price", cumulative_cost).withColumn(
        "rank", dense_rank().over(cost_desc_window)
    )
    selected = ranked.filter("rank > n_spare AND cost > 0")
    return checkpoint(
        selected.select(
            "set_id", "signature", col("in_deleted").alias("deleted"), "first_set"
        )
    )


def _build_index_entries(
    batch: pa.RecordBatch, partitioning: Partitioning
) -> pa.RecordBatch:
    sets = batches.to_python_list(batch["shingles"])
    sizes = shingles.get_set_sizes(sets)
    placements = partitioning.place(sizes)
    segments = shingles.build_segments(sets, placements)
    n_steps = np.bincount(
        segments.segment_of_shingle, minlength=len(segments.number)
    ).clip(1, 2)
    n_required = partitioning.max_distance(sizes, sizes)[placements.owner] + 1
    n_spare = (
        batches.run_sums(n_steps, batches.lengths_to_offsets(placements.n_segments))
        - n_required
    )
    is_other_band = placements.band != partitioning.band(sizes)[placements.owner]
    is_deletable = n_steps[segments.segment_of_shingle] == 2
    segment_idx = np.concatenate(
        [np.arange(len(segments.number)), segments.segment_of_shingle[is_deletable]]
    )
    deleted_shingles = np.concatenate(
        [np.zeros_like(segments.signature), segments.shingles[is_deletable]]
    )
    placement_idx = segments.placement[segment_idx]
    return pa.record_batch(
        {
            "set_id": batch["set_id"].to_numpy()[placements.owner[placement_idx]],
            "signature": segments.signature[segment_idx] - deleted_shingles,
            "deleted": np.arange(len(segment_idx)) >= len(segments.number),
            "segment": segments.number[segment_idx],
            "n_steps": n_steps[segment_idx],
            "n_spare": pa.array(
                n_spare[placement_idx], mask=is_other_band[placement_idx]
            ),
        }
    )
