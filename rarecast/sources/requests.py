"""Parse JSON scoring requests into typed inputs and validation errors."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, struct, when

from rarecast.functions.shapes import alias_columns, expand_struct_once
from rarecast.functions.values import in_domain, parse_number
from rarecast.runtime import create_small_dataframe
from rarecast.schema import INPUT_FIELDS, INPUTS, Field
from rarecast.sources.strict_text import parse_json_members

# How the JSON reader renders numbers that overflow a double.
_OVERFLOWS = ('"Infinity"', '"-Infinity"')


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a small request log from ``records``, with sequential ``request_id`` values starting at 0."""
    return create_small_dataframe(
        spark, enumerate(map(json.dumps, records)), "request_id bigint, body string"
    )


def decode(requests_df: DataFrame) -> DataFrame:
    """Parse and validate the ``body`` column of a batch or streaming DataFrame, keeping all existing columns.

    Adds ``is_valid``; ``is_malformed``, true unless the body is a single strict JSON object; the ten typed inputs
    with defaults applied, null for invalid requests; ``faults``, an array of (field, reason) validation errors;
    and ``defaulted``, a struct that flags which optional inputs were omitted.
    """
    # Parse values as strings so that a type mismatch is reported for one field rather than the whole body.
    parsed_df = parse_json_members(
        requests_df, "body", [field.external_name for field in INPUT_FIELDS]
    )
    inputs_df = parsed_df.withColumns(
        {field.name: _value_or_default(field) for field in INPUT_FIELDS}
    )
    reasons = struct(
        *[_reject_reason(field).alias(field.name) for field in INPUT_FIELDS]
    ).alias("_reasons")
    validated_df = inputs_df.select(
        *requests_df.columns, "members", expand_struct_once(struct(*INPUTS, reasons))
    )

    is_malformed = col("members").isNull()
    is_valid = col("is_valid")
    has_no_errors = coalesce(*[f"_reasons.{name}" for name in INPUTS]).isNull()
    optional_fields = [field for field in INPUT_FIELDS if field.default is not None]
    return validated_df.withColumn("is_valid", ~is_malformed & has_no_errors).select(
        *requests_df.columns,
        is_valid,
        is_malformed.alias("is_malformed"),
        *[
            when(is_valid, col(field.name).try_cast(field.dtype)).alias(field.name)
            for field in INPUT_FIELDS
        ],
        _validation_errors().alias("faults"),
        struct(
            *[_raw_value(field).isNull().alias(field.name) for field in optional_fields]
        ).alias("defaulted"),
    )


def response_columns() -> list[Column]:
    """Return the response columns for a scored request: the prediction, the risk and the inputs used."""
    inputs = struct(
        *[col(field.name).alias(field.external_name) for field in INPUT_FIELDS]
    )
    return alias_columns(
        stroke_prediction=col("prediction"),
        stroke_risk_probability=col("risk"),
        input=inputs,
    )


def _raw_value(field: Field) -> Column:
    return col(f"members.{field.external_name}")


def _value_or_default(field: Field) -> Column:
    """Return the field's value as a string or double, or its default if it was omitted."""
    raw_value = _raw_value(field)
    return when(raw_value.isNull(), field.default).otherwise(
        raw_value if field.is_text else parse_number(raw_value)
    )


def _reject_reason(field: Field) -> Column:
    """Return the reason code of the first validation rule the field fails, or null if it is valid."""
    raw_value = _raw_value(field)
    value = col(field.name)
    reason = when(raw_value == col("null_mark"), "null_value")
    if field.default is None:
        reason = reason.when(raw_value.isNull(), "absent")
    if not field.is_text:
        parse_error = when(raw_value.isin(*_OVERFLOWS), "out_of_domain").otherwise(
            "not_number"
        )
        reason = reason.when(value.isNull(), parse_error)
    is_allowed = (
        in_domain(field) & (value % 1 == 0)
        if field.dtype == "int"
        else in_domain(field)
    )
    return reason.when(~is_allowed, "out_of_domain")


def _validation_errors() -> Column:
    field_checks = array(
        *[
            struct(*alias_columns(field=name, reason=col(f"_reasons.{name}")))
            for name in INPUTS
        ]
    )
    body_errors = array(struct(*alias_columns(field="body", reason="malformed")))
    field_errors = F.filter(field_checks, lambda check: check["reason"].isNotNull())
    return (
        when(col("is_valid"), array())
        .when(col("members").isNull(), body_errors)
        .otherwise(field_errors)
    )
