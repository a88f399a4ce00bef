"""Spark session utilities: shared storage, checkpointing, caching and parallelism."""

import atexit
import logging
import math
import pickle
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_STEPS = 10
MAX_ROWS_PER_TASK = 2_000_000

logger = logging.getLogger(__name__)

_setup_lock = threading.Lock()
_cache_lock = threading.Lock()
_caches_in_use: dict[object, DataFrame] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach and that outlives them: ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder, which is removed on exit.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            shared_dir = tempfile.mkdtemp(prefix="rarecast-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, requested_dir: str | None, job_name: str
) -> str:
    """Log and return a job's output directory: ``requested_dir`` if given, otherwise a new scratch directory."""
    output_dir = requested_dir or new_scratch_dir(spark, job_name)
    logger.log(
        logging.INFO if requested_dir else logging.WARNING,
        "The %s outputs go to %s",
        job_name,
        output_dir,
    )
    return output_dir


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object and its code using cloudpickle. Workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet, which is faster than ``checkpoint`` on large data and allows column pruning."""
    path = new_scratch_dir(rows.sparkSession, "columns")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, then remove the upstream shuffle files."""
    checkpointed_df = checkpoint(rows)
    release_shuffles(rows)
    return checkpointed_df


def release_shuffles(materialized_df: DataFrame) -> None:
    """Remove a materialized DataFrame's shuffle files without waiting for garbage collection."""
    rdd = materialized_df.rdd
    # Spark only cleans dependencies it has already resolved; toDebugString() resolves the full lineage.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(blocking=True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lineage is kept, so lost partitions are recomputed.

    Spark shares one cache entry between equivalent plans, so only the last block using it unpersists it.
    """
    cache_token = object()
    with _cache_lock:
        _caches_in_use[cache_token] = rows.persist()
    try:
        yield rows
    finally:
        with _cache_lock:
            del _caches_in_use[cache_token]
            if not any(map(rows.sameSemantics, _caches_in_use.values())):
                rows.unpersist()


def choose_partition_count(
    spark: SparkSession, n_rows: int, min_rows_per_partition: int
) -> int:
    """Choose a partition count for repeatedly scanned data: one per core, subject to partition size limits."""
    target_partitions = min(
        spark.sparkContext.defaultParallelism, n_rows // min_rows_per_partition
    )
    return max(1, target_partitions, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def choose_task_count(spark: SparkSession, n_units: int, units_per_task: int) -> int:
    """Choose a task count that fills all cores in each wave, with at most about ``units_per_task`` work units each."""
    n_cores = spark.sparkContext.defaultParallelism
    return max(
        1, min(n_units, n_cores * math.ceil(n_units / (n_cores * units_per_task)))
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless ``df`` already has enough partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def map_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in concurrent driver threads and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent steps concurrently and return the results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few tuples (e.g. fitted parameters) that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
