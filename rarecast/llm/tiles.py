"""Verify similarity join candidates in tiles, to avoid materialising a row per pair of sets.

Sets that share posting lists are grouped into cells of bounded size. A tile pairs the sets of one cell that probe
a posting list with the sets of a second cell that are indexed in such a list. Thousands of near-duplicates thus
reduce to a few tiles spread across tasks, and each pair of sets belongs to only one tile.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from rarecast.functions.arrays import flatten_lists
from rarecast.functions.shapes import alias_columns
from rarecast.llm import batches
from rarecast.llm.components import connected_components, local_connected_components
from rarecast.runtime import checkpoint

CELL_WEIGHT = 250_000
WEIGHT_PER_SET = 200

_SHINGLES_PER_PRODUCT = 2048
_NO_CORE = -1
_FAMILY_KEY = ["family", "core"]
_ROLES = ["probing", "listed"]
_POSTING_LIST_KEY = ["signature", "deleted"]
_TILE_KEY = ["probing_cell", "listed_cell"]


def all_links(
    sets: DataFrame, postings: DataFrame, probes: DataFrame, min_percent: int
) -> DataFrame:
    """Verify all candidates and return one row per tile and linked set.

    The output has ``set_id``, ``doc_id``, ``n_links`` and ``reaches``, the smallest id reachable within the tile.
    ``sets`` must have ``set_id``, ``doc_id``, ``n_copies`` and ``shingles``. Each link is counted once per copy of
    the matching set.
    """
    probed_postings = _filter_probed_postings(postings, probes)
    cells = _assign_cells(_assign_families(sets, probes.union(probed_postings)))
    cell_pairs = _group_by_cell(probes, cells, "probing").join(
        _group_by_cell(probed_postings, cells, "listed"), _POSTING_LIST_KEY
    )
    return _verify_tiles(_explode_tile_members(cell_pairs), sets, min_percent)


def connecting_links(
    sets: DataFrame, postings: DataFrame, probes: DataFrame, min_percent: int
) -> DataFrame:
    """Return enough links to produce the same connected components as ``all_links``.

    The work is linear in the size of a dense cluster. Each multi-cell family is hash-partitioned twice, with
    different seeds, and verified within each cell. This connects most of a dense cluster into one *core*, whose
    sets need no further comparison with each other. All other candidates are still verified.
    """
    probed_postings = _filter_probed_postings(postings, probes)
    cells = _assign_cells(_assign_families(sets, probes.union(probed_postings)))
    seeded_cells = cells.filter("n_cells > 1").select(
        "set_id", explode(array(_cell_id(0), _cell_id(1))).alias("cell")
    )
    self_join_columns = dict.fromkeys(_TILE_KEY, col("cell")) | dict.fromkeys(
        _ROLES, lit(True)
    )
    intra_cell_links = _verify_tiles(
        seeded_cells.withColumns(self_join_columns), sets, min_percent
    )
    if not intra_cell_links.isEmpty():
        cells = _assign_cells(
            _with_cores(cells.drop("n_cells", "cell"), intra_cell_links)
        )
    probe_groups = checkpoint(_group_by_cell(probes, cells, "probing"))
    posting_groups = checkpoint(_group_by_cell(probed_postings, cells, "listed"))
    with_cores = probe_groups.join(
        posting_groups.select(*_POSTING_LIST_KEY, "listed_core").distinct(),
        _POSTING_LIST_KEY,
    )
    remaining_probes = with_cores.filter(
        (col("probing_core") != col("listed_core")) | (col("listed_core") == _NO_CORE)
    )
    return intra_cell_links.union(
        _verify_tiles(
            _explode_tile_members(
                remaining_probes.join(
                    posting_groups, [*_POSTING_LIST_KEY, "listed_core"]
                )
            ),
            sets,
            min_percent,
        )
    )


def _filter_probed_postings(postings: DataFrame, probes: DataFrame) -> DataFrame:
    return checkpoint(
        postings.join(
            checkpoint(probes.select(*_POSTING_LIST_KEY).distinct()), _POSTING_LIST_KEY
        ).select(*probes.columns)
    )


def _assign_families(sets: DataFrame, entries: DataFrame) -> DataFrame:
    """Assign each set a ``family`` by following parent pointers for three hops.

    A set's parent is the smallest ``first_set`` of its posting lists. Families only co-locate near-duplicates and
    do not affect which links are found.
    """
    weights = sets.select(
        "set_id", "doc_id", (size("shingles") + WEIGHT_PER_SET).alias("weight")
    )
    parents = entries.groupBy("set_id").agg(F.min("first_set").alias("family"))
    families = pointers = checkpoint(parents.join(weights, "set_id"))
    for _ in range(2):
        next_hop = pointers.select(
            *alias_columns(family=col("set_id"), onward=col("family"))
        )
        families = families.join(next_hop, "family", "left").withColumn(
            "family", coalesce("onward", "family")
        )
        families = families.drop("onward")
    return families.withColumn("core", lit(_NO_CORE))


def _with_cores(families: DataFrame, links: DataFrame) -> DataFrame:
    """Give each connected component over ``CELL_WEIGHT`` its own ``family`` and ``core``: its smallest set id."""
    components = connected_components(links.select("doc_id", "reaches")).toDF(
        "doc_id", "component"
    )
    labelled = families.join(components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )
    checkpointed = checkpoint(labelled)
    core_id = when(F.sum("weight") > CELL_WEIGHT, F.min("set_id")).alias("found")
    cores = checkpoint(checkpointed.groupBy("component").agg(core_id).dropna())
    updated_keys = {name: coalesce("found", name) for name in _FAMILY_KEY}
    return (
        checkpointed.join(cores, "component", "left")
        .withColumns(updated_keys)
        .select(*families.columns)
    )


def _assign_cells(families: DataFrame) -> DataFrame:
    """Add each family's ``n_cells``, based on its total weight, and each set's ``cell``."""
    checkpointed = checkpoint(families)
    cell_counts = checkpoint(
        checkpointed.groupBy(_FAMILY_KEY).agg(
            ceil(F.sum("weight") / CELL_WEIGHT).alias("n_cells")
        )
    )
    return checkpoint(
        checkpointed.join(cell_counts, _FAMILY_KEY).withColumn("cell", _cell_id(0))
    )


def _cell_id(seed: int) -> Column:
    return xxhash64(
        *_FAMILY_KEY, lit(seed), pmod(xxhash64("set_id", lit(seed)), col("n_cells"))
    )


def _group_by_cell(entries: DataFrame, cells: DataFrame, role: str) -> DataFrame:
    """Collect the sorted set ids per posting list and cell into a column named after ``role``."""
    cell_columns = [col(name).alias(f"{role}_{name}") for name in ("core", "cell")]
    return (
        entries.join(cells, "set_id")
        .groupBy(*_POSTING_LIST_KEY, *cell_columns)
        .agg(sort_array(collect_list("set_id")).alias(role))
    )


def _explode_tile_members(cell_pairs: DataFrame) -> DataFrame:
    """Explode cell pairs sharing a posting list into one row per tile and set, with ``probing`` and ``listed`` flags."""
    tiles = cell_pairs.groupBy(*_TILE_KEY).agg(
        *[array_distinct(flatten(collect_set(role))).alias(role) for role in _ROLES]
    )
    members = tiles.withColumn("set_id", explode(array_union(*_ROLES)))
    return members.withColumns(
        {role: array_contains(role, col("set_id")) for role in _ROLES}
    )


def _verify_tiles(members: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile.sort_by("doc_id"), min_percent)

    tiles = members.join(sets, "set_id").groupBy(*_TILE_KEY)
    return checkpoint(
        tiles.applyInArrow(
            verify, "set_id bigint, doc_id bigint, n_links bigint, reaches bigint"
        )
    )


def _verify_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Link the pairs in a tile that meet the Jaccard threshold.

    The larger set of each pair is the probe side, with ties going to the higher set id.
    """
    set_ids, doc_ids, n_copies = (
        tile[name].to_numpy() for name in ("set_id", "doc_id", "n_copies")
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    probing = np.flatnonzero(tile["probing"].to_numpy())
    listed = np.flatnonzero(tile["listed"].to_numpy())
    overlap = _intersection_sizes(
        flatten_lists(tile["shingles"]), sizes, probing, listed
    )
    is_similar = 100 * overlap >= min_percent * (
        sizes[probing, None] + sizes[listed] - overlap
    )
    rank = np.argsort(np.lexsort((set_ids, sizes)))
    rows, columns = np.nonzero(is_similar & (rank[probing, None] > rank[listed]))
    larger, smaller = probing[rows], listed[columns]
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, larger, n_copies[smaller])
    np.add.at(n_links, smaller, n_copies[larger])
    component_ids = doc_ids[local_connected_components(len(tile), larger, smaller)]
    return pa.table(
        {
            "set_id": set_ids,
            "doc_id": doc_ids,
            "n_links": n_links,
            "reaches": component_ids,
        }
    ).filter(n_links > 0)


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices in blocks of bounded size.

    Only shingles that occur more than once are included.
    """
    order = np.argsort(shingles)
    counts = np.diff(
        np.flatnonzero(batches.run_start_mask(shingles[order])), append=len(order)
    )
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(counts > 1, counts)
    ]
    offsets = batches.lengths_to_offsets(counts[counts > 1])
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(offsets) - 1, _SHINGLES_PER_PRODUCT):
        block = offsets[start : start + _SHINGLES_PER_PRODUCT + 1]
        incidence = np.zeros((len(sizes), len(block) - 1), np.float32)
        incidence[
            set_indices[block[0] : block[-1]], batches.offsets_to_parent_indices(block)
        ] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap
