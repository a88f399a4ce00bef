"""Deduplicate requests across micro-batches.

Duplicates can arrive arbitrarily late, so no watermark could safely evict ``dropDuplicates`` state. Request IDs are
stored in Parquet instead, partitioned by time bucket. Duplicates share ``logged_at``, so each micro-batch lists and
reads only the partitions for its own rows, regardless of history length or restarts.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, unix_seconds

from rarecast.functions.values import SECONDS_PER_DAY
from rarecast.runtime import cached
from rarecast.sources import files


@dataclass(frozen=True)
class SeenRequestStore:
    """Deduplication state: each processed request ID and the micro-batch in which it first appeared."""

    path: str
    bucket_seconds: int = SECONDS_PER_DAY

    @contextmanager
    def first_arrivals(
        self, requests_df: DataFrame, batch_id: int
    ) -> Iterator[DataFrame]:
        """Yield the requests not seen in earlier batches, and record them when the ``with`` block succeeds.

        ``requests_df`` must already be distinct. A replayed batch ignores its own entries, and appending them
        again is harmless.
        """
        bucket = floor(unix_seconds("logged_at") / self.bucket_seconds)
        with cached(requests_df.withColumn("bucket", bucket)) as bucketed_df, cached(
            self._unseen(bucketed_df, batch_id)
        ) as new_df:
            yield new_df.drop("bucket")
            new_ids_df = new_df.select(
                "request_id", lit(batch_id).cast("bigint").alias("step"), "bucket"
            )
            new_ids_df.hint("rebalance", "bucket").write.parquet(
                self.path, mode="append", partitionBy="bucket"
            )

    def _unseen(self, requests_df: DataFrame, batch_id: int) -> DataFrame:
        spark = requests_df.sparkSession
        partition_dirs = [
            f"{self.path}/bucket={row.bucket}"
            for row in requests_df.select("bucket").distinct().collect()
        ]
        if existing_dirs := [
            partition_dir
            for partition_dir in partition_dirs
            if files.exists(spark, partition_dir)
        ]:
            seen_df = spark.read.schema("request_id bigint, step bigint").parquet(
                *existing_dirs
            )
            return requests_df.join(
                seen_df.filter(col("step") < batch_id), "request_id", "left_anti"
            )
        return requests_df
