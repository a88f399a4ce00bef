"""Estimate the guesses an attacker needs for a string from its minimum-cost pattern segmentation (Wheeler, 2016).

Costs are base-10 logarithms of guess counts, so they are additive across segments. Patterns have a bounded length or
period, which keeps the runtime linear in the length of the string.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import chain
from math import inf, log10
from typing import NamedTuple

MAX_PATTERN_LENGTH = 20
MIN_PATTERN_LENGTH = 3

COST_PER_CHARACTER = 1.0
COST_PER_PATTERN = log10(5)

# Unshifted and shifted rows of a US keyboard. A leading space pads each indented row.
KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_KEY_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
_KEYS = {
    key: (row, column, shifted)
    for shifted, rows in enumerate((KEY_ROWS, SHIFTED_KEY_ROWS))
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_KEY_MOVES = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Map leetspeak digits and symbols to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DAY_AND_MONTH = f"(?:{_DAY}[-./_]?{_MONTH}|{_MONTH}[-./_]?{_DAY})"
_DATE_GUESSES = {
    re.compile(_YEAR): 200,
    re.compile(f"{_DAY_AND_MONTH}[-./_]?[0-9]{{2}}"): 100 * 366,
    re.compile(f"{_DAY_AND_MONTH}[-./_]?{_YEAR}"): 200 * 366,
    re.compile(f"{_YEAR}[-./_]?{_DAY_AND_MONTH}"): 200 * 366,
}
_REPEAT = re.compile(rf"(.{{1,{MAX_PATTERN_LENGTH}}}?)\1++", re.DOTALL)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


def estimate_guess_cost(value: str, ranks: Mapping[str, int]) -> float:
    return sum(segment.cost for segment in find_min_cost_segments(value, ranks))


def find_min_cost_segments(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Segment ``value`` into words, dates, repeats, keyboard walks and brute-force spans with minimum total cost.

    ``ranks`` maps lowercase words to their 1-based rank in the order an attacker would try them.
    """
    min_costs = [0.0] + [inf] * len(value)
    backpointers: list[Segment | None] = [None] * (len(value) + 1)
    repeats = dict(_match_repeats(value, ranks))
    for start in range(len(value)):
        matches = chain(
            _match_words(value, start, ranks),
            _match_dates(value, start),
            _match_keyboard_walks(value, start),
            repeats.get(start, ()),
        )
        candidates = [
            Segment(kind, start, end, cost + COST_PER_PATTERN)
            for kind, end, cost in matches
        ]
        for candidate in [
            *candidates,
            Segment("brute_force", start, start + 1, COST_PER_CHARACTER),
        ]:
            if min_costs[start] + candidate.cost < min_costs[candidate.end]:
                min_costs[candidate.end], backpointers[candidate.end] = (
                    min_costs[start] + candidate.cost,
                    candidate,
                )
    return _backtrack(backpointers)


def _backtrack(backpointers: list[Segment | None]) -> list[Segment]:
    """Reconstruct the optimal segmentation, merging adjacent brute-force characters into one span."""
    segments, segment = [], backpointers[-1]
    while segment:
        if segments and segment.kind == segments[-1].kind == "brute_force":
            segments[-1] = segments[-1]._replace(
                start=segment.start, cost=segments[-1].cost + segment.cost
            )
        else:
            segments.append(segment)
        segment = backpointers[segment.start]
    return segments[::-1]


def _match_words(
    value: str, start: int, ranks: Mapping[str, int]
) -> Iterator[tuple[str, int, float]]:
    """Yield dictionary matches at ``start``.

    The guess count is the word's rank, doubled per capital and leet substitution. All caps counts as one capital.
    """
    for end in range(
        start + MIN_PATTERN_LENGTH, min(start + MAX_PATTERN_LENGTH, len(value)) + 1
    ):
        substring = value[start:end]
        lowered = substring.lower()
        for word in (lowered, lowered.translate(_LEET_SUBSTITUTIONS)):
            if word in ranks:
                n_capitals = (
                    1 if substring.isupper() else sum(map(str.isupper, substring))
                )
                n_substitutions = sum(
                    actual != expected for actual, expected in zip(lowered, word)
                )
                yield "word", end, log10(
                    ranks[word] * 2 ** (n_capitals + n_substitutions)
                )


def _match_dates(value: str, start: int) -> Iterator[tuple[str, int, float]]:
    for pattern, guesses in _DATE_GUESSES.items():
        if match := pattern.match(value, start):
            yield "date", match.end(), log10(guesses)


def _match_keyboard_walks(value: str, start: int) -> Iterator[tuple[str, int, float]]:
    """Yield keyboard walks at ``start``.

    The guess count is the number of starting keys times the walk length, multiplied by the number of directions at
    each turn and doubled at each shift toggle.
    """
    guesses, prev_direction = len(_KEYS) // 2, None
    for end in range(start + 2, min(start + MAX_PATTERN_LENGTH, len(value)) + 1):
        prev_key = _KEYS.get(value[end - 2])
        key = _KEYS.get(value[end - 1])
        direction = prev_key and key and (key[0] - prev_key[0], key[1] - prev_key[1])
        if direction not in _KEY_MOVES:
            return
        guesses *= (1 if direction == prev_direction else len(_KEY_MOVES)) * (
            1 if prev_key[2] == key[2] else 2
        )
        prev_direction = direction
        if end - start >= MIN_PATTERN_LENGTH:
            yield "walk", end, log10(guesses * (end - start))


def _match_repeats(
    value: str, ranks: Mapping[str, int]
) -> Iterator[tuple[int, list[tuple[str, int, float]]]]:
    """Yield repeat matches by start position. The guess count is the unit's guess count times the repeat count.

    A match may start at a later repetition because the first may be part of a word.
    """
    for match in _REPEAT.finditer(value):
        period = len(match[1])
        unit_cost = estimate_guess_cost(match[1], ranks)
        for start in range(match.start(), match.end() - period, period):
            yield start, [
                (
                    "repeat",
                    match.end(),
                    unit_cost + log10((match.end() - start) // period),
                )
            ]
