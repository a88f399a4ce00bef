"""Strict wrappers for Spark's CSV and JSON parsers. Rows are parsed independently, and bad rows never fail the job."""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_csv,
    from_json,
    get,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    when,
    xxhash64,
)

from rarecast.functions.shapes import expand_struct_once

# ``from_csv`` treats this character as a line separator and leaks the remaining text into the next row.
# During parsing it is replaced with a line feed, which cannot occur within a line.
_CSV_LINE_END = "\uffff"

# The parser strips ``charToEscapeQuoteEscaping`` from quoted text, so set it to a character it never receives.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": _CSV_LINE_END,
    "columnNameOfCorruptRecord": "_misfit",
}

# ``from_csv`` fails on lines with more fields than this, regardless of parse mode.
_CSV_MAX_FIELDS = 20_480

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}

# Spark's JSON parser rejects 1,000 levels of nesting, 1,000-digit numbers and 50,000-character keys.
_JSON_SAFE_COUNT = 990
_JSON_SAFE_LENGTH = 16_000
_JSON_TOKEN = re.compile(
    r"""(?sx) (?P<key>"(?:[^"\\]++|\\.)*+")(?=\s*+:) | "(?:[^"\\]++|\\.)*+"?
                                 | (?P<number>[-0-9][-+.eE0-9]*+) | . """
)


def parse_csv_fields(
    df: DataFrame, column: str, field_names: Sequence[str]
) -> DataFrame:
    """Add the unquoted fields of the CSV line in ``column``. All are null if the line has the wrong field count."""
    line = col(column)
    line_end = lit(_CSV_LINE_END)
    placeholder = lit("\n")
    has_extra_fields = line.rlike(
        rf'^(?>"(?:[^"]++|"")*+",|[^,]*+,){{{len(field_names)}}}'
    )
    is_too_wide = (octet_length(line) >= _CSV_MAX_FIELDS) & has_extra_fields
    sanitized_line = when(is_too_wide, "").otherwise(
        replace(line, line_end, placeholder)
    )

    schema = ", ".join(f"{name} string" for name in (*field_names, "_misfit"))
    parsed_df = df.select(
        "*", expand_struct_once(from_csv(sanitized_line, schema, _CSV_OPTIONS))
    )
    is_well_formed = col("_misfit").isNull()
    fields = [
        when(is_well_formed, replace(name, placeholder, line_end)).alias(name)
        for name in field_names
    ]
    return parsed_df.select(*df.columns, *fields)


def parse_json_members(
    df: DataFrame, column: str, field_names: Sequence[str]
) -> DataFrame:
    """Add a ``members`` struct of top-level fields as strings, null unless ``column`` is a single strict JSON object.

    Missing keys are null, duplicate keys keep their last value, and true and false become 1 and 0. An explicit
    null becomes the sentinel in the added ``null_mark`` column.

    On its own, ``from_json`` cannot distinguish a null from a missing key and ignores text after the first value.
    The sentinel, a JSON value derived from the input's hash, solves both problems. It is appended to the input
    inside an envelope array, where it is the second element only if the input is exactly one value.
    """
    sentinel_expr = concat(lit("["), xxhash64(column).cast("string"), lit("]"))
    prepared_df = df.withColumns(
        {"null_mark": sentinel_expr, "_json": _fit_parser_limits(col(column))}
    )
    sentinel = col("null_mark")
    text = _replace_bare_literals(
        col("_json"), {"true": lit("1"), "false": lit("0"), "null": sentinel}
    )
    envelope = concat(
        lit('{"_items":['), text, lit(',{"_seal":"'), sentinel, lit('"}]}')
    )

    members_ddl = ", ".join(f"{name} string" for name in (*field_names, "_seal"))
    schema = f"_items array<struct<{members_ddl}>>, _broken string"
    parsed_df = prepared_df.select(
        "*", expand_struct_once(from_json(envelope, schema, _JSON_OPTIONS))
    )
    is_well_formed = col("_broken").isNull() & (get("_items", 1)["_seal"] == sentinel)
    return parsed_df.select(
        *df.columns, sentinel, when(is_well_formed, get("_items", 0)).alias("members")
    )


def _fit_parser_limits(text: Column) -> Column:
    """Simplify JSON that may exceed the parser's limits, preserving how it validates. Other input is unchanged."""

    @arrow_udf("string")
    def simplify_json_udf(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return texts
        return pa.array(
            [text and _simplify_json(text) for text in texts.to_pylist()], texts.type
        )

    n_bytes = octet_length(text)
    may_exceed_depth = regexp_count(text, lit(r"[\[{]")) >= _JSON_SAFE_COUNT
    may_exceed_limits = (
        (n_bytes >= _JSON_SAFE_LENGTH)
        | may_exceed_depth
        | text.rlike(f"(?<![0-9])[0-9]{{{_JSON_SAFE_COUNT // 3}}}")
    )
    return coalesce(
        simplify_json_udf(
            when((n_bytes >= _JSON_SAFE_COUNT) & may_exceed_limits, text)
        ),
        text,
    )


def _simplify_json(text: str) -> str:
    """Replace nested values with ``[]`` and shorten long keys and numbers. Return an empty string if any is invalid."""
    stack = [[]]
    try:
        for match in _JSON_TOKEN.finditer(text):
            token = match[0]
            if match.lastgroup and len(token) >= _JSON_SAFE_COUNT:
                value = json.loads(token, parse_int=float)
                token = '""' if match["key"] else repr(value).replace("inf", "1e999")
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                json.loads("".join(stack.pop()), parse_int=float, parse_constant=int)
                stack[-1].append("[]")
    except ValueError:
        return ""
    return "".join(map("".join, stack))


def _replace_bare_literals(text: Column, replacements: dict[str, Column]) -> Column:
    """Replace unquoted JSON literals that follow a colon.

    This also alters strings containing a colon followed by the literal, but no field name, number or category does.
    The trailing space prevents a malformed ``true5`` from becoming ``15``.
    """
    replaced, has_literal = text, lit(False)
    for literal, replacement in replacements.items():
        padded_replacement = concat(lit(":"), replacement, lit(" "))
        replaced = regexp_replace(
            replaced, lit(rf":[ \t\r\n]*+{literal}"), padded_replacement
        )
        has_literal |= text.contains(literal)
    return when(has_literal, replaced).otherwise(text)
