"""Column expressions for building and expanding structs."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, inline, lit, struct


def alias_columns(**values: Any) -> list[Column]:
    """Alias each column or literal with its keyword name."""
    return [lit(value).alias(name) for name, value in values.items()]


def group_key(columns: Iterable[str]) -> Column:
    """Build a composite join key that is never null, even if ``columns`` is empty."""
    return struct(lit(0).alias("_any"), *columns)


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record, where a record maps names to columns or literals."""
    return inline(array(*[struct(*alias_columns(**record)) for record in records]))


def expand_struct_once(struct_col: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Catalyst inlines a projected expression into every filter on its fields. These filters cannot be pushed
    below a generator, so using one avoids repeated evaluation.
    """
    return inline(array(struct_col))


def nested_literal(value: Any, dtype: str) -> Column:
    """Build a literal from nested lists and dicts, sending it to the JVM in a single call."""
    return from_json(lit(json.dumps(value)), dtype)
