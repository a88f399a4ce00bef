"""Exact Jaccard similarity self-join on documents' word shingles, based on the pigeonhole principle.

1. Identical shingle sets are deduplicated.
2. Shingles are hashed into segments (``shingles``). A set with more unshared segments than a match could differ in
   has no match and is pruned (``private_segments``). This eliminates most of a corpus.
3. The remaining sets are indexed by their segments and those segments' one-deletion neighbours. Each set probes the
   cheapest posting lists that are guaranteed to contain all its matches (``segment_index``).
4. Candidates are verified on their full sets (``tiles``) and grouped into connected components (``components``).

Nothing is capped or sampled. Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes. Joins on
potentially skewed keys use two materialised tables, so that adaptive query execution can split hot keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from rarecast.functions.arrays import to_list_array
from rarecast.llm import batches, segment_index, shingles, tiles
from rarecast.llm.components import connected_components
from rarecast.llm.private_segments import count_private_segments
from rarecast.llm.shingles import Partitioning
from rarecast.llm.tables import (
    select_ids_and_texts,
    materialise_for_join,
    releasing_shuffles,
)
from rarecast.runtime import checkpoint

SHINGLE_WORDS = 5
MIN_PERCENT = 80

_FINGERPRINT = ["key", "key_rest"]
_PROFILE_SCHEMA = """doc_id bigint, n_shingles bigint, key bigint, key_rest bigint,
                     placements array<struct<band bigint, n_segments bigint, max_distance bigint>>"""


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``min_percent``.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts directly linked rows,
    including exact duplicates. Texts that are null or have no words have no links. Rows with the same id share a
    component. Rows with a null id have no links and a null component. Other columns are ignored.

    Counting requires verifying every link within a group of distinct near-duplicates. If ``count_links`` is false,
    ``n_links`` is omitted and pairs already known to be connected are skipped. The components are the same.
    """
    if not 0 < min_percent <= 100 or width < 1:
        raise ValueError(
            "The similarity must be from 1 to 100 percent, and a shingle needs a word."
        )
    partitioning = Partitioning(min_percent)
    texts = select_ids_and_texts(docs)
    has_id = col("doc_id").isNotNull()
    with releasing_shuffles(docs.sparkSession):
        profiles = checkpoint(_build_set_profiles(texts, width, partitioning))
        distinct_sets = _deduplicate_sets(
            profiles.filter(has_id & (col("n_shingles") > 0))
        )
        candidates = _filter_candidate_sets(
            texts.filter(has_id), distinct_sets, width, partitioning
        )
        sets = checkpoint(_with_shingles(candidates, texts, width))
        postings = segment_index.build_postings(sets, partitioning)
        verify = tiles.all_links if count_links else tiles.connecting_links
        results = _assign_components(
            distinct_sets,
            verify(
                sets,
                postings,
                segment_index.select_cheapest_probes(postings),
                min_percent,
            ),
        )
    groups = profiles.join(results, _FINGERPRINT, "left").select(
        "doc_id",
        "n_shingles",
        when(has_id, coalesce("component_id", "doc_id")).alias("component_id"),
        coalesce(when(has_id, col("n_links")), lit(0)).alias("n_links"),
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    If that document has duplicate rows, only one is kept. Rows with a null id are all kept.
    """
    per_id = (
        find_near_duplicate_groups(docs, width, min_percent, count_links=False)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_stats = per_id.agg(
        (F.max("component_id") == col("doc_id")).alias("stays"),
        count("*").alias("n_rows"),
    )
    affected_ids = checkpoint(id_stats.filter("NOT stays OR n_rows > 1"))
    unaffected_docs = docs.join(
        materialise_for_join(affected_ids.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])
    duplicate_ids = affected_ids.filter("stays").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicate_rows = docs.join(
        materialise_for_join(duplicate_ids), "doc_id", "left_semi"
    ).select(docs["*"])
    return unaffected_docs.union(duplicate_rows.dropDuplicates(["doc_id", "text"]))


def _build_set_profiles(
    texts: DataFrame, width: int, partitioning: Partitioning
) -> DataFrame:
    """Compute the size, fingerprint and placements of each row's shingle set."""

    def profile_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in batches.iter_batch_slices(rows):
            sets = shingles.build_shingle_sets(batch_texts, width)
            sizes = shingles.get_set_sizes(sets)
            placements = partitioning.place(sizes)
            structs = (
                pa.record_batch(placements._asdict())
                .drop_columns("owner")
                .to_struct_array()
            )
            placement_lists = to_list_array(
                structs, np.bincount(placements.owner, minlength=len(sets))
            )
            columns = [
                batch["doc_id"],
                sizes,
                *shingles.compute_fingerprints(sets),
                placement_lists,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", *_FINGERPRINT, "placements"]
            )

    return texts.mapInArrow(profile_batches, _PROFILE_SCHEMA)


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct set, with a ``set_id``, its smallest ``doc_id`` and its row count."""
    distinct_sets = profiles.groupBy(*_FINGERPRINT, "placements").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n_copies")
    )
    return checkpoint(distinct_sets.withColumn("set_id", monotonically_increasing_id()))


def _filter_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, width: int, partitioning: Partitioning
) -> DataFrame:
    """Keep the sets that may have a match. Sets with colliding keys share their counts, so they are never pruned."""
    bands = (
        distinct_sets.select(inline("placements"))
        .groupBy("band")
        .agg(F.sum("n_segments").alias("n_segments"))
    )
    private_counts = count_private_segments(
        texts, width, partitioning, bands.agg(F.max("n_segments")).first()[0] or 0
    )
    flagged_sets = distinct_sets.withColumn(
        "collides", count("*").over(Window.partitionBy("key")) > 1
    )
    placements = flagged_sets.select("*", inline("placements")).join(
        private_counts, ["key", "band"], "left"
    )
    candidates = placements.filter("collides OR coalesce(n_private, 0) <= max_distance")
    return candidates.select("set_id", "doc_id", "n_copies", "key").distinct()


def _with_shingles(distinct_sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add a ``shingles`` column computed from the text of each set's representative document."""

    def add_shingles(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in batches.iter_batch_slices(rows):
            sets = shingles.build_shingle_sets(batch_texts, width)
            lists = to_list_array(np.concatenate(sets), shingles.get_set_sizes(sets))
            key_matches = (
                shingles.compute_fingerprints(sets)[0] == batch["key"].to_numpy()
            )
            yield batch.select(["set_id", "doc_id", "n_copies"]).append_column(
                "shingles", lists
            ).filter(key_matches)

    schema = "set_id bigint, doc_id bigint, n_copies bigint, shingles array<bigint>"
    return (
        texts.join(materialise_for_join(distinct_sets), "doc_id")
        .mapInArrow(add_shingles, schema)
        .dropDuplicates(["set_id"])
    )


def _assign_components(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(
        links.select("doc_id", "reaches")
    ).withColumnRenamed("node", "doc_id")
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    results = distinct_sets.join(degrees, "set_id", "left").join(
        components, "doc_id", "left"
    )
    return checkpoint(
        results.select(
            *_FINGERPRINT,
            coalesce("component", "doc_id").alias("component_id"),
            (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
        )
    )
