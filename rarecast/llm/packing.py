"""Bin-pack tokenised documents into training sequences, splitting only documents that exceed the sequence length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rarecast.llm import batches, bin_search
from rarecast.llm.tables import select_ids_and_texts
from rarecast.llm.token_ids import Encoder
from rarecast.runtime import checkpoint, broadcast_with_code

SEQUENCE_LENGTH = 2048
END_ID = 0
PIECES_PER_SHARD = 12_000

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = END_ID,
) -> DataFrame:
    """Return ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32) per piece.

    Each document is tokenised and ``eos_id`` is appended, so null or empty text yields only that token. If a
    document exceeds ``capacity``, every piece except the first fills a whole sequence. Each row is treated as a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    encoder = broadcast_with_code(docs.sparkSession, Encoder(tokenizer_json))

    def encode_and_split(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in batches.iter_batch_slices(rows):
            pieces = []
            for doc_id, tokens in zip(
                batch["doc_id"].to_pylist(), encoder.value.encode(texts)
            ):
                ids = np.append(tokens, np.uint32(eos_id)).astype("<u4", copy=False)
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            end - start,
                            ids[start:end].tobytes(),
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), _PIECE_SCHEMA)

    return select_ids_and_texts(docs).mapInArrow(
        encode_and_split, from_arrow_schema(_PIECE_SCHEMA)
    )


def place(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    shard_size: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. ``length`` must be from 1 to ``capacity``.

    Pieces are randomly assigned to shards of about ``shard_size``, regardless of id or source. Each shard therefore
    has the same length distribution and is packed independently, which wastes about half a sequence per shard. The
    assignment is checkpointed, so a retried task packs the same pieces in the same way.
    """
    unassigned = pieces.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    numbered = checkpoint(
        unassigned.withColumn("serial", monotonically_increasing_id())
    )
    n_shards = numbered.count() // shard_size + 1

    def pack_shard(shard_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard_pieces = rows.sort_by("serial")["piece"].combine_chunks()
        lengths = shard_pieces.field("length").to_numpy().astype(np.int64)
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
        bins = bin_search.pack(lengths.tolist(), capacity)
        order = np.concatenate(bins)
        bin_offsets = batches.lengths_to_offsets([len(items) for items in bins])
        bin_ids = batches.offsets_to_parent_indices(bin_offsets)
        token_offsets = batches.lengths_to_offsets(lengths[order])
        columns = [
            shard_pieces.take(order),
            bin_ids * n_shards + shard_key[0].as_py(),
            token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]],
        ]
        return pa.table(columns, ["piece", "sequence_id", "offset"])

    schema = (
        numbered.select("piece").schema.add("sequence_id", "long").add("offset", "long")
    )
    shards = numbered.withColumn(
        "shard", pmod(xxhash64("serial"), lit(n_shards))
    ).groupBy("shard")
    return shards.applyInArrow(pack_shard, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
