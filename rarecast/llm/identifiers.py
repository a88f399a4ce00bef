"""Detect direct identifiers (PII) in text: email addresses, IP addresses, payment cards and phone numbers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rarecast.functions.shapes import alias_columns
from rarecast.llm import spans


@dataclass(frozen=True)
class EntityKind:
    """Detection rules for one kind of protected entity.

    ``hint`` is a cheap prefilter regex that must match every text containing an entity. ``valid`` validates a match,
    and invalid matches are dropped without retrying. ``canonical`` normalises an entity's variants to a single form.
    """

    name: str
    pattern: str
    hint: str = ""
    valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), compute_luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# Possessive quantifiers and lookbehinds avoid quadratic time and deep recursion on long runs without affecting matches.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ENTITY_KINDS = (
    EntityKind("email", _EMAIL, "@"),
    EntityKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        _is_ip_address,
    ),
    EntityKind(
        "card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    EntityKind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone, _extract_digits
    ),
)


def span(
    match: Column, order: int, kind: str, entity: Column, replacement: Column | str
) -> Column:
    """Build a span struct that sorts by ``start``, then by the ``order`` of its kind."""
    fields = alias_columns(
        start=match["start"], order=order, end=match["end"], kind=kind
    )
    return struct(*fields, *alias_columns(entity=entity, replacement=replacement))


def find_entities(text: Column, kinds: Sequence[EntityKind] = ENTITY_KINDS) -> Column:
    """Return a sorted array of entity spans, empty for null text. Kinds are matched separately, so spans may overlap."""

    def find_spans(order: int, kind: EntityKind) -> Column:
        def build_span(match: Column) -> Column:
            entity = concat(lit(f"{kind.name}:"), kind.canonical(match["value"]))
            return span(match, order, kind.name, entity, f"[{kind.name.upper()}]")

        valid_matches = F.filter(
            spans.find_matches(text, kind.pattern),
            lambda match: kind.valid(match["value"]),
        )
        return when(
            text.rlike(kind.hint), transform(valid_matches, build_span)
        ).otherwise(array())

    return sort_array(
        concat(*[find_spans(order, kind) for order, kind in enumerate(kinds)])
    )
