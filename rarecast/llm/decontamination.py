"""Detect benchmark items in documents, including variants with different numbers, names or units.

Documents and items are split into windows of template tokens and hash-joined. Windows that imply roughly the same
item offset in a document form an occurrence. An occurrence counts only if its slots are filled consistently: a value
repeated in the item must be repeated in the document, and distinct names must stay distinct. Verbatim windows always
count. A slot-heavy window matches different values only when aligned with an anchor, a window with more literals.

Documents are not shuffled. A bounded-size bitmap prefilters windows that may be in the benchmark, and an exact join
removes the false positives, so the benchmark can be any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rarecast.functions.arrays import from_matrix
from rarecast.functions.shapes import alias_columns
from rarecast.llm import batches, templates
from rarecast.llm.tables import select_ids_and_texts, materialise_for_join
from rarecast.llm.templates import ParsedTexts, Templates
from rarecast.runtime import checkpoint

BITMAP_BITS_PER_WINDOW = 4096
MAX_BITMAP_BITS = 2**28

# Templates use many times more memory than their source text.
SLICE_BYTES = 2**20

_DOC = ["doc_id", "text_hash"]
_ITEM = ["item_id", "item_hash", "n_tokens"]
_WINDOW_SCHEMA = """doc_id bigint, text_hash bigint, n_tokens bigint, signature bigint, values array<bigint>,
                    kinds array<tinyint>, bounds array<bigint>, phrases array<bigint>, needs_anchor boolean"""


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent windows of ``window`` tokens must cover at least ``min_tokens`` item tokens or a ``min_coverage``
    fraction of them. Items shorter than a window must match in full. Items shorter than ``min_item_tokens`` are
    indistinguishable from ordinary text and never match. ``min_consistency`` is the minimum fraction of non-conflicting
    slots in an occurrence. Each insertion or deletion within an occurrence may be up to ``max_drift`` tokens long.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_item_tokens: int = 5
    min_consistency: float = 0.8
    max_drift: int = 4


DEFAULT_CRITERIA = MatchCriteria()


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: MatchCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Return one row per document and ``benchmark_df`` item (``item_id``, ``text``) found anywhere in its text.

    ``doc_id`` and ``text_hash`` identify the document. ``coverage`` is the fraction of item tokens matched, and
    ``reparameterised`` indicates that some matched only with different slot values. Matching ignores case and
    punctuation. Null texts never match, ids may be null, duplicate rows in either table count once, and other columns
    are ignored.
    """
    item_windows_df = checkpoint(_item_windows(benchmark_df, criteria))
    matched_windows_df = _join_matching_windows(
        _with_text_hash(docs_df), item_windows_df
    )
    occurrences_df = _score_occurrences(
        _with_occurrences(matched_windows_df.distinct(), criteria.max_drift)
    )
    matched_tokens = when(
        col("consistency") >= criteria.min_consistency, col("covered")
    ).otherwise(col("quoted"))
    n_matched = size(_collect_union(matched_tokens))
    n_verbatim = size(_collect_union(col("quoted")))
    matches_df = occurrences_df.groupBy(*_DOC, *_ITEM).agg(
        *alias_columns(n_matched=n_matched, reparameterised=n_matched > n_verbatim)
    )
    coverage = col("n_matched") / col("n_tokens")
    contaminated_df = matches_df.filter(
        (col("n_matched") >= criteria.min_tokens) | (coverage >= criteria.min_coverage)
    )
    return contaminated_df.select(
        *_DOC, "item_id", coverage.alias("coverage"), "reparameterised"
    )


def contamination_report(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: MatchCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``item_id``, ``coverage`` and ``reparameterised`` per input row.

    The last three describe the item with the highest coverage, with ties broken by smallest id.
    """
    item_match = struct("item_id", "coverage", "reparameterised")
    matches_by_doc = find_contamination(docs_df, benchmark_df, criteria).groupBy(
        struct(*_DOC).alias("doc")
    )
    summary_df = matches_by_doc.agg(
        count("*").alias("n_items"),
        min_by(item_match, struct(-col("coverage"), item_match)).alias("best"),
    )
    return (
        docs_df.select(_row_key().alias("doc"))
        .join(checkpoint(summary_df), "doc", "left")
        .select(
            "doc.doc_id",
            col("best").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce("best.coverage", lit(0.0)).alias("coverage"),
            coalesce("best.reparameterised", lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: MatchCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated_df = materialise_for_join(
        find_contamination(docs_df, benchmark_df, criteria)
        .select(struct(*_DOC).alias("doc"))
        .distinct()
    )
    return docs_df.join(
        contaminated_df, _row_key() == contaminated_df["doc"], "left_anti"
    )


def _row_key() -> Column:
    """Build a composite join key that distinguishes documents even when ids are null or duplicated."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def _with_text_hash(docs_df: DataFrame) -> DataFrame:
    return select_ids_and_texts(docs_df).withColumn("text_hash", xxhash64("text"))


def _join_matching_windows(
    texts_df: DataFrame, item_windows_df: DataFrame
) -> DataFrame:
    """Join item windows to the values and positions of their matching document windows."""
    slot_heavy_df = item_windows_df.filter("needs_anchor")
    has_slot_heavy = not slot_heavy_df.isEmpty()
    found_cols = alias_columns(
        found=col("values"), found_bounds=col("bounds"), found_phrase=col("phrases")[0]
    )
    doc_windows_df = _document_windows(
        texts_df, item_windows_df, has_slot_heavy
    ).select(*_DOC, "signature", "needs_anchor", *found_cols)
    doc_windows_df = checkpoint(doc_windows_df) if has_slot_heavy else doc_windows_df
    item_renames = {"doc_id": "item_id", "text_hash": "item_hash"}
    join_keys = ["signature", "needs_anchor"]
    matched_df = (
        doc_windows_df.filter("NOT needs_anchor")
        .join(item_windows_df.withColumnsRenamed(item_renames), join_keys)
        .drop(*join_keys)
    )
    if not has_slot_heavy:
        return matched_df

    # Anchors fix the token or phrase position of each slot-heavy window, which avoids cross-joining lists of numbers.
    def explode_positions(name: str, *positions: Column) -> Column:
        return posexplode(array(*positions)).alias("scale", name)

    item_positions = (col("bounds")[0], col("phrases")[0])
    doc_positions = (col("found_bounds")[0], col("found_phrase"))
    n_literals = size(F.filter("kinds", lambda kind: kind == templates.LITERAL))
    anchors_df = matched_df.filter(
        n_literals >= templates.MIN_LITERAL_SHARE * size("kinds")
    )
    offset = explode_positions(
        "offset",
        *[
            doc_pos - item_pos
            for item_pos, doc_pos in zip(item_positions, doc_positions)
        ]
    )
    item_starts_df = slot_heavy_df.withColumnsRenamed(item_renames).select(
        "*", explode_positions("start", *item_positions)
    )
    anchored_df = (
        anchors_df.select("text_hash", "item_hash", offset)
        .distinct()
        .join(item_starts_df, ["item_hash", "scale"])
    )
    candidates_df = doc_windows_df.filter("needs_anchor").select(
        "*", explode_positions("place", *doc_positions)
    )
    expected_df = anchored_df.withColumn("place", col("start") + col("offset"))
    return matched_df.union(
        expected_df.join(
            candidates_df, ["text_hash", "scale", "place", *join_keys]
        ).select(*matched_df.columns)
    )


def _item_windows(benchmark_df: DataFrame, criteria: MatchCriteria) -> DataFrame:
    def extract_windows(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches.iter_batch_slices(record_batches, SLICE_BYTES):
            item_templates = Templates.of(texts)
            for width in range(
                np.clip(criteria.min_item_tokens, 1, criteria.window),
                criteria.window + 1,
            ):
                for parsed, starts, signatures in item_templates.windows(width):
                    lengths = np.diff(parsed.offsets)[parsed.owners(starts)]
                    is_eligible = (np.minimum(lengths, criteria.window) == width) & (
                        lengths >= criteria.min_item_tokens
                    )
                    yield _build_window_batch(
                        batch,
                        item_templates,
                        parsed,
                        width,
                        starts[is_eligible],
                        signatures[is_eligible],
                    )
            for parsed, starts, coarse_signatures in item_templates.vague_windows(
                criteria.window
            ):
                yield _build_window_batch(
                    batch,
                    item_templates,
                    parsed,
                    criteria.window,
                    starts,
                    coarse_signatures,
                    needs_anchor=True,
                )

    texts_df = _with_text_hash(
        benchmark_df.select(col("item_id").alias("doc_id"), "text")
    )
    return texts_df.mapInArrow(extract_windows, _WINDOW_SCHEMA)


def _document_windows(
    texts_df: DataFrame, item_windows_df: DataFrame, include_slot_heavy: bool
) -> DataFrame:
    """Return the document windows that pass a bitmap prefilter built from the item windows.

    With ``include_slot_heavy``, also return slot-heavy windows from the same documents that pass the prefilter.
    """
    n_windows, widths = item_windows_df.agg(
        count("*"), collect_set(size("values"))
    ).first()
    n_bits = min(
        2 ** (max(n_windows, 1) * BITMAP_BITS_PER_WINDOW - 1).bit_length(),
        MAX_BITMAP_BITS,
    )
    bitmap = texts_df.sparkSession.sparkContext.broadcast(
        _build_bitmap(item_windows_df, n_bits)
    )

    def is_in_bitmap(signatures: np.ndarray) -> np.ndarray:
        bits = signatures & (n_bits - 1)
        return (bitmap.value[bits >> 6] >> (bits & 63) & 1) == 1

    def extract_windows(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches.iter_batch_slices(record_batches, SLICE_BYTES):
            doc_templates = Templates.of(texts)
            may_have_anchor = np.zeros(len(batch), bool)
            for width in widths:
                for parsed, starts, signatures in doc_templates.windows(width):
                    hits = np.flatnonzero(is_in_bitmap(signatures))
                    may_have_anchor[parsed.owners(starts[hits])] = True
                    yield _build_window_batch(
                        batch,
                        doc_templates,
                        parsed,
                        width,
                        starts[hits],
                        signatures[hits],
                    )
            if include_slot_heavy and may_have_anchor.any():
                width = max(widths)
                for parsed, starts, coarse_signatures in doc_templates.vague_windows(
                    width
                ):
                    hits = may_have_anchor[parsed.owners(starts)] & is_in_bitmap(
                        coarse_signatures
                    )
                    yield _build_window_batch(
                        batch,
                        doc_templates,
                        parsed,
                        width,
                        starts[hits],
                        coarse_signatures[hits],
                        needs_anchor=True,
                    )

    return texts_df.mapInArrow(extract_windows, _WINDOW_SCHEMA)


def _build_bitmap(windows_df: DataFrame, n_bits: int) -> np.ndarray:
    bits_df = windows_df.select(col("signature").bitwiseAND(n_bits - 1).alias("bit"))
    mask = expr("shiftleft(1L, int(bit % 64))")
    word_masks = (
        bits_df.groupBy(shiftright("bit", 6).alias("word"))
        .agg(bit_or(mask).alias("mask"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return bitmap


def _build_window_batch(
    batch: pa.RecordBatch,
    text_templates: Templates,
    parsed: ParsedTexts,
    width: int,
    starts: np.ndarray,
    signatures: np.ndarray,
    needs_anchor: bool = False,
) -> pa.RecordBatch:
    """Build one row per window, with its elements' token boundaries in ``bounds`` and phrase indices in ``phrases``."""
    row_indices = parsed.owners(starts)
    element_indices = starts[:, None] + np.arange(width)
    bounds = parsed.bounds[starts[:, None] + np.arange(width + 1)]
    phrases = (
        np.searchsorted(text_templates.by_phrase.bounds, bounds[:, :-1], side="right")
        - 1
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(row_indices) for name in _DOC},
            "n_tokens": np.diff(text_templates.by_token.offsets)[row_indices],
            "signature": signatures,
            "values": from_matrix(parsed.values[element_indices].view(np.int64)),
            "kinds": from_matrix(parsed.kinds[element_indices]),
            "bounds": from_matrix(
                bounds - text_templates.by_token.offsets[row_indices, None]
            ),
            "phrases": from_matrix(
                phrases - text_templates.by_phrase.offsets[row_indices, None]
            ),
            "needs_anchor": np.full(len(starts), needs_anchor),
        }
    )


def _with_occurrences(shared: DataFrame, max_drift: int) -> DataFrame:
    """Add each window's item-to-document ``shift``, that shift's window count (``support``), and an ``occurrence`` id."""
    window_spec = Window.partitionBy(*_DOC, *_ITEM).orderBy("shift")
    shift_df = shared.withColumn("shift", col("found_bounds")[0] - col("bounds")[0])
    drift_df = shift_df.withColumn(
        "drift", col("shift") - lag("shift").over(window_spec)
    )
    occurrence = count_if(col("drift") > max_drift).over(window_spec)
    return drift_df.select(
        "*",
        *alias_columns(
            occurrence=occurrence,
            support=count("*").over(window_spec.rangeBetween(0, 0)),
        )
    )


def _resolve_slot_values(windows_df: DataFrame) -> DataFrame:
    """Return the slot value (``filler``) and the ``covered`` and ``quoted`` tokens per occurrence and item phrase.

    Windows can conflict because one may end inside a slot. Complete phrases take priority, then unchanged ones.
    """
    index = col("step")
    start = col("bounds")[index]
    end = col("bounds")[index + 1]
    n_doc_tokens = col("found_bounds")[index + 1] - col("found_bounds")[index]
    slot = struct(
        *alias_columns(
            kind=col("kinds")[index],
            value=col("values")[index],
            found=col("found")[index],
        )
    )
    priority = struct(
        end - start,
        slot["value"] == slot["found"],
        n_doc_tokens,
        "support",
        "shift",
        slot,
    )
    elements_df = windows_df.select("*", posexplode("phrases").alias("step", "phrase"))
    tokens_df = elements_df.withColumn("token", explode(sequence(start, end - 1)))
    return tokens_df.groupBy(*_DOC, *_ITEM, "occurrence", "phrase").agg(
        max_by(slot, priority).alias("filler"),
        collect_set("token").alias("covered"),
        collect_set(when(col("values") == col("found"), col("token"))).alias("quoted"),
    )


def _score_occurrences(windows_df: DataFrame) -> DataFrame:
    """Compute the ``covered`` and ``quoted`` item tokens and the slot ``consistency`` of each occurrence.

    A slot conflicts if it maps an item value to a second replacement, or maps two names to the same replacement.
    """
    kind, item_value, doc_value = (
        col("filler")[name] for name in ("kind", "value", "found")
    )
    is_slot = kind.isin(templates.NUMBER, templates.UNIT, templates.NAME)
    is_name = kind == templates.NAME

    def count_distinct_if(condition: Column, *cols: Column) -> Column:
        return size(collect_set(when(condition, xxhash64(*cols))))

    n_one_to_many = count_distinct_if(
        is_slot, item_value, doc_value
    ) - count_distinct_if(is_slot, item_value)
    n_many_to_one = count_distinct_if(
        is_name, item_value, doc_value
    ) - count_distinct_if(is_name, doc_value)
    consistency = 1 - (n_one_to_many + n_many_to_one) / greatest(
        count_if(is_slot), lit(1)
    )
    agg_exprs = alias_columns(
        covered=_collect_union(col("covered")),
        quoted=_collect_union(col("quoted")),
        consistency=consistency,
    )
    return (
        _resolve_slot_values(windows_df)
        .groupBy(*_DOC, *_ITEM, "occurrence")
        .agg(*agg_exprs)
    )


def _collect_union(tokens: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(tokens))))
