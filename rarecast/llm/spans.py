"""Find and replace spans of text with built-in functions alone, in time that is linear in the text.

Positions count code points from 0, and ends are exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    concat,
    concat_ws,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from rarecast.functions.shapes import alias_columns

_SCAN_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even if ``body`` uses it inside a loop."""
    return transform(array(value), body)[0]


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """For each element, 0 combined with all elements before it. Blocks keep the arrays that get copied short."""

    def scan(block: Column, start: Column) -> Column:
        return aggregate(
            block,
            array(start),
            lambda seen, x: array_append(seen, combine(_last(seen), x)),
        )

    def in_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(values, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        def continued(carried: Column) -> Column:
            return transform(
                blocks,
                lambda block, i: F.slice(scan(block, carried[i]), 1, size(block)),
            )

        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        return flatten(let(scan(totals, lit(0)), continued))

    return let(let(numbers, in_blocks), scan_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a Java pattern, each with ``start``, ``end`` and ``value``."""

    def locate(values: Column) -> Column:
        def at(gaps: Column) -> Column:
            def span(passed: Column, i: Column) -> Column:
                start = passed + gaps[i]
                return struct(
                    *alias_columns(
                        start=start, end=start + length(values[i]), value=values[i]
                    )
                )

            strides = transform(values, lambda value, i: gaps[i] + length(value))
            return transform(
                exclusive_scan(strides, lambda total, stride: total + stride), span
            )

        gap_lengths = transform(split(text, pattern), lambda gap: length(gap))
        return when(size(values) > 0, let(gap_lengths, at)).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Give ``body`` a function that cuts out a span of the text. ``substring`` would walk from the start each time."""

    def with_characters(characters: Column) -> Column:
        return body(
            lambda start, end: array_join(
                F.slice(characters, start + 1, end - start), ""
            )
        )

    return let(split(text, ""), with_characters)


def max_preceding_ends(spans: Column) -> Column:
    """For each of the spans, which are ordered by start, the furthest end of those before it."""
    return exclusive_scan(spans["end"], lambda furthest, end: greatest(furthest, end))


def replace(text: Column, spans: Column) -> Column:
    """Put each span's ``replacement`` in its place. Spans that overlap give way to the first one's, all together."""

    def rewrite(found: Column) -> Column:
        def assemble(cut: Callable[[Column, Column], Column]) -> Column:
            def up_to_span(covered: Column, i: Column) -> Column:
                span = found[i]
                return when(
                    span["start"] >= covered,
                    concat(cut(covered, span["start"]), span["replacement"]),
                )

            head = array_join(transform(max_preceding_ends(found), up_to_span), "")
            return concat(head, cut(array_max(found["end"]), length(text)))

        return when(size(found) > 0, with_text_slicer(text, assemble)).otherwise(text)

    return let(spans, rewrite)


def format_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def summary_columns(spans: Column, base_kinds: list[str]) -> list[Column]:
    """``n_<kind>`` for each base kind, ``base_sha256`` of the listing of those spans, and the listing of all."""

    def of_kinds(kinds: list[str]) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(kinds))

    counts = [
        size(of_kinds([kind])).cast("bigint").alias(f"n_{kind}") for kind in base_kinds
    ]
    return [
        *counts,
        sha2(format_spans(of_kinds(base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _last(values: Column) -> Column:
    return element_at(values, -1)
