"""Column expressions for missing values, domain validation and numeric parsing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    floor,
    lit,
    try_divide,
    unix_seconds,
    var_pop,
    when,
)

from rarecast.schema import Field

# A decimal number in ASCII digits, with optional sign, fraction, exponent and surrounding spaces.
NUMBER_TEXT = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

SECONDS_PER_DAY = 86_400


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Nulls propagate. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def is_binary(column: str) -> Column:
    return col(column).isin(0, 1)


def in_domain(field: Field) -> Column:
    """Check the field's column against its allowed categories or range. Nulls propagate."""
    value = col(field.name)
    return (
        value.isin(*field.categories)
        if field.is_text
        else value.between(field.low, field.high)
    )


def category_code(field: Field) -> Column:
    """Encode the column's value as its index in ``field.categories``, or null for an unknown category."""
    text = col(field.name)
    return coalesce(
        *[
            when(text == category, code)
            for code, category in enumerate(field.categories)
        ]
    )


def parse_number(text: Column, dtype: str = "double") -> Column:
    """Parse ``text`` as a number, returning null if it is malformed, non-finite or does not fit ``dtype``.

    This is stricter than a cast, which also accepts ``nan``, ``inf`` and ``1f``. ``1.0`` is a valid integer.
    """
    number = text.try_cast("double")
    if dtype == "double":
        return when(text.rlike(NUMBER_TEXT) & is_finite(number), number)
    # Fast path: nearly all integers are 0/1 flags, which can skip the regex.
    flag = when(text.isin("0", "1"), text.cast(dtype))
    return flag.when(
        text.rlike(NUMBER_TEXT) & (number % 1 == 0), number.try_cast(dtype)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_squared_deviations(value: Column) -> Column:
    """Return an aggregate expression for the sum of squared deviations from the mean.

    A constant column gives exactly 0, even when Spark's merging of partial variances introduces rounding error.
    """
    return when(F.min(value) < F.max(value), var_pop(value) * count(value)).otherwise(
        0.0
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )
