"""Queries that load and audit CSV deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rarecast.jobs import ingest
from rarecast.operators import validation
from rarecast.plans import inputs
from rarecast.runtime import resolve_output_dir, repartition_if_small
from rarecast.schema import ATTRIBUTE_FIELDS
from rarecast.sources import deliveries
from rarecast.sources.tables import read_people, table_path


def load_patient_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivery files into a typed table, quarantining malformed lines."""
    lines = deliveries.read_lines(
        spark, inputs.restore_delivery_files(spark, data_dir, named=True), named=True
    )
    return ingest.load_lines(
        deliveries.parse_lines(repartition_if_small(lines)),
        resolve_output_dir(spark, output, "loading"),
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, to detect deliveries with unexpected non-numeric values."""
    return validation.infer_types(
        _read_raw_records(spark, data_dir), deliveries.COLUMNS, ["file_name"]
    )


def csv_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cast failures per numeric attribute, separately from values missing in the source."""
    return validation.summarize_cast_failures(
        _read_raw_records(spark, data_dir), ATTRIBUTE_FIELDS
    )


def load_with_fallback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the scoring input read from Parquet with the CSV fallback used when the Parquet table is missing."""
    csv_path = inputs.restore_delivery_files(spark, data_dir)
    output = resolve_output_dir(spark, output, "loading")
    load_csv = partial(ingest.load_files, spark, csv_path, output, ingest.AS_DELIVERIES)
    primary_df = read_people(spark, table_path(data_dir, "screenings"), load_csv)
    return primary_df.unionByName(read_people(spark, f"{csv_path}.parquet", load_csv))


def merge_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the patient table and return the latest record for each patient."""
    patients = inputs.read_patients(spark, data_dir)
    lines = inputs.read_delivery_lines(spark, data_dir)
    return ingest.merge_deliveries(
        patients, lines, resolve_output_dir(spark, output, "merge")
    )


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.select_records(
        deliveries.split_fields(inputs.read_delivery_lines(spark, data_dir))
    )
