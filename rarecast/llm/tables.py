"""Shared operator helpers for reading corpus tables and materialising DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from rarecast.operators.lookup import BROADCAST_BYTES, estimate_row_bytes
from rarecast.runtime import checkpoint, repartition_if_small
from rarecast.sources.tables import table_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and repartition small inputs to use every core.

    Pruning the other columns avoids reading them and prevents name collisions.
    """
    return repartition_if_small(
        docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    )


def materialise_for_join(df: DataFrame) -> DataFrame:
    """Checkpoint a table that will be joined to full texts, and broadcast it if small to avoid shuffling them."""
    checkpointed = checkpoint(df)
    n_bytes = checkpointed.agg(F.sum(estimate_row_bytes(checkpointed))).first()[0] or 0
    return broadcast(checkpointed) if n_bytes <= BROADCAST_BYTES else checkpointed


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each query ends, instead of waiting for garbage collection.

    Intended for chains of checkpoints, which never reread the shuffles that produced them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
