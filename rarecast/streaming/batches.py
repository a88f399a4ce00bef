"""Read a table as a stream and process its micro-batches with ``foreachBatch``.

Spark replays a micro-batch with the same batch ID and rows. Jobs use the batch ID as the step number when writing
to their tables, which skip steps that are already committed. Together, these give exactly-once semantics.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rarecast.runtime import repartition_if_small
from rarecast.sources import files
from rarecast.sources.tables import SCHEMAS


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet file or directory at ``path`` using the schema of the standard table ``table_name``."""
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so wrap a single file name in a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run_foreach_batch(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> None:
    """Run ``process_batch`` on all unprocessed rows. With a ``trigger_interval`` like ``"1 minute"``, keep running."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(repartition_if_small(df), batch_id)
        )
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
