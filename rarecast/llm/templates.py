"""Parse texts into templates with typed slots for numbers, names and units, and hash their sliding windows."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rarecast.functions.arrays import mix_hash64
from rarecast.llm import batches
from rarecast.llm.batches import Words

LITERAL, NUMBER, UNIT, NAME, PRONOUN = range(5)

MIN_LITERAL_SHARE = 0.375

# Slot words, matched case-insensitively. Pronouns are slots because they change along with names.
SMALL_NUMBERS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen
""".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALES = "hundred thousand million billion dozen".split()
UNIT_NOUNS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre hectare milligram gram
    kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart gallon second minute hour day
    week month year cent dollar euro rupee peso degree watt volt joule
""".split()
OTHER_UNITS = """
    inch inches foot feet yen percent mm cm m km ft yd mi mg g kg oz lb lbs ml l sec min h hr mph usd eur
    square cubic celsius fahrenheit
""".split()
GIVEN_NAMES = """
    adam ahmed alex ali alice amy ana ann anna ben betty bob carlos carol charles chen chris dan daniel david
    elizabeth emily emma eric eve fatima george hannah harry henry jack james jane janet jennifer jessica jim joe
    john jose joseph juan julia karen kate kevin laura liam linda lisa lucy maria mary michael mike mohammed nancy
    natalia noah olivia omar paul peter priya rachel raj richard robert sam sara sarah sophia susan thomas tim tom
    wei william yuki
""".split()
PRONOUNS = "he she they him her them his hers their theirs".split()

# Words that are often capitalised at the start of a sentence and should not be treated as names.
SENTENCE_STARTERS = """
    a after all an and at before but by each every find for from how i if in is it now of on so suppose that the
    then there this to we what when where which while who why with you
""".split()

_SLOT_WORDS = {
    **dict.fromkeys(SENTENCE_STARTERS, LITERAL),
    **dict.fromkeys([*SMALL_NUMBERS, *TENS, *SCALES], NUMBER),
    **dict.fromkeys(
        [*UNIT_NOUNS, *[f"{noun}s" for noun in UNIT_NOUNS], *OTHER_UNITS], UNIT
    ),
    **dict.fromkeys(GIVEN_NAMES, NAME),
    **dict.fromkeys(PRONOUNS, PRONOUN),
}

# Token tags for matching multi-token slots. Any other token is tagged with its kind.
_SMALL, _TEN, _SCALE, _AND, _PER = range(PRONOUN + 1, PRONOUN + 6)
_PARTS = {
    **dict.fromkeys(SMALL_NUMBERS, _SMALL),
    **dict.fromkeys(TENS, _TEN),
    **dict.fromkeys(SCALES, _SCALE),
    "and": _AND,
    "per": _PER,
}

# Tag sequences that form a single slot. Overlapping matches merge into one longer slot.
_PHRASES = [
    (NAME, NAME),
    (UNIT, UNIT),
    (UNIT, _PER, UNIT),
    (_TEN, _SMALL),
    *[(factor, _SCALE) for factor in (NUMBER, _SMALL, _TEN, _SCALE)],
    *[
        (_SCALE, *connector, remainder)
        for connector in ((), (_AND,))
        for remainder in (_SMALL, _TEN)
    ],
]

# A token is a number, one character of a script written without spaces, or a run of letters.
# Any other character is a separator.
_TOKEN_OR_OTHER = (
    r"(?s)(\pN+(?:[.,/:]\pN+)*|[\p{Han}\p{Hiragana}\p{Katakana}]|[\pL\pM]+)|."
)


@dataclass(frozen=True)
class ParsedTexts:
    """A batch of texts flattened into one sequence of literals and slots, with ``offsets`` delimiting the texts.

    Element ``i`` spans tokens ``bounds[i]`` to ``bounds[i + 1]``, and ``values[i]`` is their case-insensitive hash.
    """

    offsets: np.ndarray
    bounds: np.ndarray
    values: np.ndarray
    kinds: np.ndarray

    def owners(self, element_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, element_indices, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        return batches.concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )

    def outlines(self, width: int) -> np.ndarray:
        """Return the template hash of each ``width``-element window, with slots replaced by their kinds."""
        canonical = np.where(
            self.kinds == LITERAL,
            self.values,
            mix_hash64(np.arange(PRONOUN + 1))[self.kinds],
        )
        return batches.hash_windows(canonical, width)

    def is_vague(self, width: int) -> np.ndarray:
        """Flag windows that are mostly slots, whose template hash would match any list of numbers."""
        cumulative_literals = batches.lengths_to_offsets(self.kinds == LITERAL)
        return (
            cumulative_literals[width:] - cumulative_literals[:-width]
            < MIN_LITERAL_SHARE * width
        )

    def signatures(self, width: int) -> np.ndarray:
        """Return each window's template hash, or a hash of its exact tokens if the window is mostly slots."""
        signatures = self.outlines(width)
        vague_starts = np.flatnonzero(self.is_vague(width))
        exact_values = self.values[vague_starts[:, None] + np.arange(width)].ravel()
        signatures[vague_starts] = batches.hash_windows(exact_values, width)[::width]
        return signatures.view(np.int64)


@dataclass(frozen=True)
class Templates:
    """Token-level and phrase-level parses of the same texts.

    ``by_token`` only recognises names in ``GIVEN_NAMES``, so it is case-insensitive. ``by_phrase`` also treats unlisted
    capitalised words as names, and parses *Mary Jane*, *two hundred and five* or *miles per hour* as a single slot.
    """

    by_token: ParsedTexts
    by_phrase: ParsedTexts

    @classmethod
    def of(cls, texts: pa.Array) -> "Templates":
        tokens = _tokenize(texts)
        casefolded = pc.replace_substring(pc.utf8_lower(tokens.vocabulary), "ß", "ss")
        is_numeral = np.asarray(
            pc.utf8_is_numeric(pc.utf8_slice_codeunits(casefolded, 0, 1))
        )
        default_kinds = np.where(is_numeral, NUMBER, LITERAL)
        uncased_kinds = _look_up(casefolded, _SLOT_WORDS, default_kinds)
        cased_kinds = _look_up(
            casefolded,
            _SLOT_WORDS,
            np.where(pc.utf8_is_title(tokens.vocabulary), NAME, default_kinds),
        )
        codes = tokens.codes
        positions = np.arange(len(tokens.codes) + 1)
        by_token = ParsedTexts(
            tokens.offsets,
            positions,
            batches.hash_strings(casefolded)[codes],
            uncased_kinds[codes],
        )
        return cls(
            by_token,
            _merge_phrases(
                by_token,
                cased_kinds[codes],
                _look_up(casefolded, _PARTS, cased_kinds)[codes],
            ),
        )

    def windows(
        self, width: int
    ) -> Iterator[tuple[ParsedTexts, np.ndarray, np.ndarray]]:
        """Yield each parse with its window starts and signatures, deduplicating windows shared by both parses."""
        starts = self.by_token.window_starts(width)
        token_signatures = self.by_token.signatures(width)
        yield self.by_token, starts, token_signatures[starts]
        starts = self.by_phrase.window_starts(width)
        bounds = self.by_phrase.bounds
        signatures = self.by_phrase.signatures(width)[starts]
        first_tokens = bounds[starts]
        is_new = (signatures != token_signatures[first_tokens]) | (
            bounds[starts + width] - first_tokens > width
        )
        yield self.by_phrase, starts[is_new], signatures[is_new]

    def vague_windows(
        self, width: int
    ) -> Iterator[tuple[ParsedTexts, np.ndarray, np.ndarray]]:
        """Yield each parse with the starts and template hashes of its windows that are mostly slots."""
        for parsed in (self.by_token, self.by_phrase):
            starts = parsed.window_starts(width)
            starts = starts[parsed.is_vague(width)[starts]]
            yield parsed, starts, parsed.outlines(width)[starts].view(np.int64)


def _look_up(
    words: pa.Array, mapping: dict[str, int], defaults: np.ndarray
) -> np.ndarray:
    indices = (
        pc.index_in(words, pa.array(list(mapping), words.type)).fill_null(-1).to_numpy()
    )
    return np.where(
        indices < 0, defaults, np.array(list(mapping.values()))[indices]
    ).astype(np.int8)


def _merge_phrases(
    tokens: ParsedTexts, kinds: np.ndarray, tags: np.ndarray
) -> ParsedTexts:
    """Merge token sequences that match ``_PHRASES`` into single slots, without crossing text boundaries."""
    is_continuation = np.zeros(len(tags) + 1, bool)
    candidates = np.flatnonzero(tags != LITERAL)
    padded_tags = np.pad(tags, (0, 2), constant_values=LITERAL)
    text_ends = tokens.offsets[tokens.owners(candidates) + 1]
    for phrase in _PHRASES:
        starts = candidates[candidates + len(phrase) <= text_ends]
        for offset, tag in enumerate(phrase):
            starts = starts[padded_tags[starts + offset] == tag]
        is_continuation[starts[:, None] + np.arange(1, len(phrase))] = True
    bounds = np.flatnonzero(~is_continuation)
    continuations = np.flatnonzero(is_continuation)
    values = tokens.values[bounds[:-1]]
    np.add.at(
        values, np.searchsorted(bounds, continuations) - 1, tokens.values[continuations]
    )
    return ParsedTexts(
        np.searchsorted(bounds, tokens.offsets), bounds, values, kinds[bounds[:-1]]
    )


def _tokenize(texts: pa.Array) -> Words:
    """Tokenise texts, splitting into words first so the slow regex only sees distinct words that aren't plain letters."""
    words = Words.of(texts)
    normalised = pc.ascii_trim(
        pc.utf8_normalize(words.vocabulary, "NFKC"), string.punctuation
    )
    needs_split = pc.invert(_is_one_token(normalised))
    separated = pc.replace_substring_regex(
        normalised.filter(needs_split), _TOKEN_OR_OTHER, r"\1 "
    )
    tokens = Words.of(pc.replace_with_mask(normalised, needs_split, separated))
    return Words(tokens.vocabulary, *words.expand(tokens.codes, tokens.offsets))


def _is_one_token(words: pa.Array) -> pa.Array:
    """Flag alphabetic words that average at most two bytes per letter. Scripts written without spaces use three."""
    within_byte_limit = pc.less_equal(
        pc.binary_length(words), pc.multiply(pc.utf8_length(words), 2)
    )
    return pc.and_(pc.utf8_is_alpha(words), within_byte_limit)
