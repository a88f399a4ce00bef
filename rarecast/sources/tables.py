"""Schemas and readers for the six standard tables in a data directory, and for scoring input with a CSV fallback."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rarecast.operators.cleaning import conform_to_schema
from rarecast.schema import ATTRIBUTE_FIELDS, ATTRIBUTES, KEY, LABEL
from rarecast.sources import files
from rarecast.sources.sinks import read_output

PATIENT_SCHEMA = ", ".join(
    [f"{KEY} bigint", *[f"{field.name} {field.dtype}" for field in ATTRIBUTE_FIELDS]]
)

SCHEMAS = {
    "patients": PATIENT_SCHEMA,
    "screenings": PATIENT_SCHEMA,
    "patient_csv": "line_id bigint, file_name string, line string",
    "score_requests": """
        request_id bigint, caller_id bigint, patient_id bigint,
        requested_at timestamp, logged_at timestamp, body string""",
    "scored_cases": """
        case_id bigint, algorithm string, gender string, age double, hypertension int, heart_disease int,
        avg_glucose_level double, bmi double, stroke int, prediction int, probability array<double>""",
    "saved_models": """
        model_version bigint, bmi_fill double,
        slots array<struct<feature string, category string, std double>>,
        tree_weights array<double>,
        nodes array<struct<tree int, node int, slot int, threshold double, left_node int, right_node int,
                           leaf_value double, gain double, n_rows bigint>>""",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table, using an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_people(
    spark: SparkSession,
    parquet_path: str,
    csv_loader: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Read the people to score from Parquet, falling back to ``csv_loader``. Both return the same schema.

    The fallback is used only if the Parquet path does not exist. An unreadable table raises an error, so stale CSV
    data never masks a corrupt table. The id and label are optional, and ``source`` records which format was read.
    """
    if csv_loader is None or files.exists(spark, parquet_path):
        source = "parquet"
        people_df = conform_to_schema(
            read_output(spark, parquet_path), ATTRIBUTE_FIELDS, [LABEL]
        )
    else:
        source, people_df = "csv", csv_loader()
    key_col = col(KEY) if KEY in map(str.lower, people_df.columns) else lit(None)
    return people_df.select(
        lit(source).alias("source"), key_col.cast("bigint").alias(KEY), *ATTRIBUTES
    )
