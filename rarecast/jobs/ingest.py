"""Ingest raw CSV lines into typed tables."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, struct, when

from rarecast.operators.cleaning import nullify_non_finite
from rarecast.operators.ordering import top_n_per_group
from rarecast.runtime import cached
from rarecast.schema import ATTRIBUTES, KEY
from rarecast.sources import deliveries, headed_csv
from rarecast.sources.sinks import write_table
from rarecast.sources.versioned import SteppedTable

# Parses the CSV files at a path, mapping columns either by header or by the fixed delivery schema.
Parser = Callable[[SparkSession, str], DataFrame]
BY_HEADER = headed_csv.parse_files
AS_DELIVERIES = deliveries.parse_files

logger = logging.getLogger(__name__)


def load_files(
    spark: SparkSession, source: str, output: str, parser: Parser = BY_HEADER
) -> DataFrame:
    """Parse the CSV files at ``source`` and load them with ``load_lines``."""
    return load_lines(parser(spark, source), output)


def load_lines(parsed: DataFrame, output: str) -> DataFrame:
    """Write and return the typed ``records``. Write malformed lines to ``quarantine`` and log their count."""
    with _quarantine_and_cache_records(parsed, f"{output}/quarantine") as records:
        return write_table(records, f"{output}/records")


def merge_deliveries(patients: DataFrame, archive: DataFrame, output: str) -> DataFrame:
    """Upsert archived lines into the versioned patient table and return the new version.

    The table is initialised from ``patients``. Each merge writes a full snapshot, so an interrupted run leaves the
    previous version current. The latest record per id overwrites all its attributes, and ``merge_action`` indicates
    whether a row was kept, updated or inserted. Malformed lines go to ``quarantine`` under the same version.
    """
    table = SteppedTable(patients.sparkSession, f"{output}/patients")
    if not table.steps():
        table.write(0, patients)
    version = table.steps()[-1]
    with _quarantine_and_cache_records(
        deliveries.parse_lines(archive), f"{output}/quarantine/version={version + 1}"
    ) as records:
        table.write(version + 1, upsert_patients(table.read([version]), records))
    return table.read([version + 1])


def upsert_patients(patients: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the latest record per id into ``patients``, returning one row per id with its ``merge_action``."""
    target_df = nullify_non_finite(patients).select(
        KEY, struct(*ATTRIBUTES).alias("old")
    )
    updates_df = top_n_per_group(records, [KEY], [desc("line_id")], 1).select(
        KEY, struct(*ATTRIBUTES).alias("new")
    )
    old, new = col("old"), col("new")
    action = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    merged_df = target_df.join(updates_df, KEY, "full").withColumns(
        {"merge_action": action, "row": coalesce(new, old)}
    )
    return merged_df.select(KEY, "merge_action", "row.*")


@contextmanager
def _quarantine_and_cache_records(
    parsed: DataFrame, quarantine: str
) -> Iterator[DataFrame]:
    """Quarantine malformed lines and yield the records, cached until the context exits to avoid reparsing."""
    malformed_line = when(col("kind") == deliveries.MALFORMED, col("line"))
    with cached(parsed.withColumn("line", malformed_line)) as lines_df:
        if n_malformed := write_table(
            deliveries.select_malformed(lines_df), quarantine
        ).count():
            logger.warning(
                "%d malformed lines were set aside in %s", n_malformed, quarantine
            )
        yield deliveries.select_records(lines_df)
