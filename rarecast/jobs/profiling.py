"""Profile patient records before and after dropping incomplete rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rarecast.functions.shapes import explode_records
from rarecast.jobs.ingest import BY_HEADER, Parser, load_files
from rarecast.operators import distributions, profiling
from rarecast.operators.cleaning import drop_missing, filter_labelled
from rarecast.operators.stacking import union_with_source, union_all
from rarecast.runtime import run_concurrently
from rarecast.schema import (
    ATTRIBUTES,
    DISCRETE_ATTRIBUTES,
    LABEL,
    CONTINUOUS_INPUTS,
    NUMERIC_ATTRIBUTES,
    TEXT_INPUTS,
)
from rarecast.sources.sinks import write_tables


def profile_attributes(records: DataFrame) -> DataFrame:
    """Return one row (``column_name``, ``statistic``, ``result``) per attribute and statistic applicable to its type."""
    missing_stats = profiling.profile_missing_values(records, ATTRIBUTES)
    categorical_stats = profiling.describe_categorical(records, TEXT_INPUTS)
    numeric_stats = profiling.describe_numeric(records, NUMERIC_ATTRIBUTES)
    return union_all(
        [
            _unpivot_statistics(
                missing_stats,
                "missing_percent",
                present="n_present",
                missing="n_missing",
            ),
            _unpivot_statistics(categorical_stats, "top_count", distinct="n_distinct"),
            _unpivot_statistics(
                numeric_stats,
                "mean",
                "std",
                "q1",
                "median",
                "q3",
                min="min_value",
                max="max_value",
            ),
        ]
    )


def profile_study(
    spark: SparkSession, source: str, output: str, parser: Parser = BY_HEADER
) -> DataFrame:
    """Write and return the ``profile`` of the CSV files in ``source``, before and after dropping incomplete rows.

    Also writes ``records``, ``quarantine`` and the source tables for the study's charts, which use complete rows only.
    """
    records = load_files(spark, source, output, parser)
    complete_df = drop_missing(records, ATTRIBUTES)
    raw_profile, complete_profile, box_stats, densities = run_concurrently(
        spark,
        lambda: profile_attributes(records),
        lambda: profile_attributes(complete_df),
        lambda: distributions.box_stats(complete_df, CONTINUOUS_INPUTS),
        lambda: distributions.density_by_class(
            filter_labelled(complete_df, LABEL), CONTINUOUS_INPUTS, LABEL
        ),
    )
    output_tables = write_tables(
        output,
        profile=union_with_source(
            "stage", {"raw": raw_profile, "complete": complete_profile}
        ),
        value_counts=profiling.value_proportions(complete_df, DISCRETE_ATTRIBUTES),
        class_shares=profiling.class_balance(complete_df, LABEL),
        box_stats=box_stats,
        densities=densities,
    )
    return output_tables["profile"]


def _unpivot_statistics(profile: DataFrame, *columns: str, **aliases: str) -> DataFrame:
    """Unpivot the given profile columns to long format. Pass ``alias="column"`` to rename a statistic."""
    stat_columns = {column: column for column in columns} | aliases
    records = (
        {"statistic": name, "result": col(column).cast("double")}
        for name, column in stat_columns.items()
    )
    return profile.select("column_name", explode_records(records))
