"""Validate typed rows and raw string values against their field definitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, get, lit, when

from rarecast.functions.shapes import explode_records
from rarecast.functions.values import in_domain, parse_number
from rarecast.operators.cleaning import nullify_non_finite
from rarecast.operators.profiling import most_frequent
from rarecast.operators.stacking import add_missing_keys
from rarecast.schema import Field

_INTEGER_PATTERN = r"^[+-]?[0-9]{1,18}\z"

# Inferred types from the narrowest to the widest.
_TYPES = ("bigint", "double", "string")


def apply_defaults(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Fill nulls with field defaults. A DataFrame cannot distinguish null from absent; NaN is not filled."""
    optional_fields = [field for field in fields if field.default is not None]
    return df.withColumns(
        {
            field.name: coalesce(field.name, lit(field.default))
            for field in optional_fields
        }
    )


def validate(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Apply defaults, then add ``is_valid`` and ``bad_inputs``, a comma-separated list of invalid fields."""
    invalid_fields = [
        when(in_domain(field), None).otherwise(field.name) for field in fields
    ]
    validated_df = apply_defaults(df, fields).withColumn(
        "bad_inputs", concat_ws(",", *invalid_fields)
    )
    is_valid = (col("bad_inputs") == "").alias("is_valid")
    return nullify_non_finite(validated_df).select(*df.columns, is_valid, "bad_inputs")


def infer_types(
    raw_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the narrowest type that fits all values, and the non-null count, per group and string column."""
    text = col("text")
    type_index = (
        when(text.rlike(_INTEGER_PATTERN), 0)
        .when(parse_number(text).isNotNull(), 1)
        .when(text.isNotNull(), 2)
    )
    widest_type_index = coalesce(F.max(type_index), lit(len(_TYPES) - 1))
    return (
        raw_df.unpivot(list(by), list(columns), "column_name", "text")
        .groupBy(*by, "column_name")
        .agg(
            get(lit(list(_TYPES)), widest_type_index).alias("inferred_type"),
            F.count(text).alias("n_values"),
        )
    )


def summarize_cast_failures(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count null, parsed and unparseable strings per numeric field, and report the most frequent failure."""
    numeric_fields = [field for field in fields if not field.is_text]
    cast_results = raw_df.select(
        explode_records(
            {
                "column_name": field.name,
                "is_marked": col(field.name).isNull(),
                "failure": when(
                    parse_number(col(field.name), field.dtype).isNull(), col(field.name)
                ),
            }
            for field in numeric_fields
        )
    )
    is_missing = col("is_marked")
    is_failure = col("failure").isNotNull()
    count = col("count")
    report = (
        cast_results.groupBy("column_name", "is_marked", "failure")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(when(is_missing, count)).alias("n_marked"),
            F.sum(when(~is_missing & ~is_failure, count)).alias("n_parsed"),
            F.sum(when(is_failure, count)).alias("n_failed"),
            most_frequent(col("failure"), count).alias("top_failure"),
        )
    )
    return add_missing_keys(
        report, "column_name", [field.name for field in numeric_fields]
    ).fillna(0)
