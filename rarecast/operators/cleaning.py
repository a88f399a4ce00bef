"""Filter, cast, impute and encode data. A value is *missing* if it is null, NaN or infinite."""

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, concat, lit, raise_error, when

from rarecast.functions.values import (
    category_code,
    finite_or_null,
    in_domain,
    is_binary,
    is_finite,
    parse_number,
)
from rarecast.schema import Field


def _get_float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {name: finite_or_null(col(name)) for name in _get_float_columns(df)}
    )


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true if none of ``columns`` is missing, and false or null otherwise."""
    float_cols = _get_float_columns(df)
    conditions = [
        is_finite(col(name)) if name in float_cols else col(name).isNotNull()
        for name in columns
    ]
    return reduce(operator.and_, conditions)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    return df.filter(is_complete(df, columns))


def filter_labelled(df: DataFrame, label_col: str) -> DataFrame:
    """Keep rows whose label is 0 or 1."""
    return df.filter(is_binary(label_col))


def filter_in_domain(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Keep rows in which every field is within its domain. The predicates are pushed down to the Parquet scan."""
    return df.filter(reduce(operator.and_, map(in_domain, fields)))


def nullify_out_of_domain(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace out-of-domain values with null, leaving the rest of the row unchanged."""
    return df.withColumns(
        {field.name: when(in_domain(field), col(field.name)) for field in fields}
    )


def column_mean(df: DataFrame, column: str) -> float | None:
    """Return the mean of the non-missing values, or None if there are none."""
    return df.agg(avg(finite_or_null(col(column)))).first()[0]


def fill_missing(df: DataFrame, column: str, value: float | None) -> DataFrame:
    """Replace missing numeric values with ``value``, or with null if it is None."""
    return df.withColumn(column, coalesce(finite_or_null(col(column)), lit(value)))


def encode_categories(
    df: DataFrame, fields: Sequence[Field], strict: bool = False
) -> DataFrame:
    """Encode text fields as their fixed codes. Unknown categories become null or, if ``strict``, fail the job."""

    def encode_field(field: Field) -> Column:
        error = raise_error(concat(lit(f"{field.name} has no code for: "), field.name))
        raise_on_unknown = when(col(field.name).isNotNull(), error)
        return (
            coalesce(category_code(field), raise_on_unknown)
            if strict
            else category_code(field)
        )

    return df.withColumns(
        {field.name: encode_field(field) for field in fields if field.is_text}
    )


def conform_to_schema(
    df: DataFrame, fields: Sequence[Field], optional: Collection[str] = ()
) -> DataFrame:
    """Rename and cast columns to their declared names and types, matching names case-insensitively.

    Missing values and values that cannot be cast become null, as does an absent ``optional`` column.
    """
    source_dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    missing_cols = [
        field.name
        for field in fields
        if field.name.lower() not in source_dtypes and field.name not in optional
    ]
    if missing_cols:
        raise ValueError(f"The table lacks these columns: {', '.join(missing_cols)}")

    def cast_field(field: Field) -> Column:
        dtype = source_dtypes.get(field.name.lower())
        value = col(field.name)
        if dtype is None:
            return lit(None).cast(field.dtype)
        if dtype == field.dtype or field.is_text or dtype == "boolean":
            return value.cast(field.dtype)
        return parse_number(value.cast("string"), field.dtype)

    return nullify_non_finite(
        df.withColumns({field.name: cast_field(field) for field in fields})
    )
