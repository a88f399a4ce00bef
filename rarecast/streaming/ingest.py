"""Streaming ingestion of CSV delivery lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rarecast.operators.cleaning import is_complete
from rarecast.runtime import cached, run_concurrently
from rarecast.schema import ATTRIBUTES, LABEL
from rarecast.sources import deliveries
from rarecast.sources.versioned import SteppedTable, UpsertTable
from rarecast.streaming.batches import run_foreach_batch


def ingest_deliveries(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append to ``records`` and ``quarantine``, update the per-file ``load_report``, and return the report."""
    spark = lines.sparkSession
    records = SteppedTable(spark, f"{output}/records")
    quarantine = SteppedTable(spark, f"{output}/quarantine")
    load_report = UpsertTable(spark, f"{output}/load_report", _sum_counts_by_file)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(deliveries.parse_lines(batch_df)) as parsed_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: records.write(batch_id, deliveries.select_records(parsed_df)),
                lambda: quarantine.write(
                    batch_id, deliveries.select_malformed(parsed_df)
                ),
                lambda: load_report.upsert(batch_id, _get_line_counts(parsed_df)),
            )

    run_foreach_batch(lines, output, process_batch, every)
    return load_report.read()


def _get_line_counts(parsed_df: DataFrame) -> DataFrame:
    """Return 0/1 indicators for each line, to be summed into the per-file load report."""
    kind = col("kind")
    is_record = kind == deliveries.RECORD
    flags = {
        "n_lines": lit(True),
        "n_headers": kind == deliveries.HEADER,
        "n_records": is_record,
        "n_malformed": kind == deliveries.MALFORMED,
        "n_incomplete": is_record
        & ~is_complete(parsed_df, ATTRIBUTES).eqNullSafe(True),
        "n_positive": is_record & col(LABEL).eqNullSafe(1),
    }
    return parsed_df.select(
        "file_name", *[flag.cast("bigint").alias(name) for name, flag in flags.items()]
    )


def _sum_counts_by_file(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in tallies.drop("file_name").columns]
    )
