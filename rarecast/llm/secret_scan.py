"""Detect secrets in text using regex patterns and the estimated guess cost of values in credential contexts."""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length
from pyspark.sql.pandas.types import from_arrow_schema

from rarecast.llm import batches, guess_cost
from rarecast.llm.batches import Words
from rarecast.llm.tables import select_ids_and_texts
from rarecast.operators.ordering import add_row_positions

DICTIONARY_WORDS = 30_000
STRONG_COST = 8.0
MIN_VALUE_LENGTH = 6

# Patterns for the base kinds. Building the minimum length into the regex is equivalent to filtering afterwards,
# except for assignments, where a short value could consume the start of the next match.
_ASSIGNMENT = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_TOKEN_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
BASE_KINDS = ["assign", *_TOKEN_PATTERNS]
KINDS = [*BASE_KINDS, "credential", "weak_credential"]

_NAME = "(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret|private|auth)[_-]?key)"
_VALUE = r"""(?:"([^"\r\n]++)"|'([^'\r\n]++)'|([^\s"',;]++))"""

# High-confidence credential contexts, followed by ambiguous contexts that may also match prose.
_CERTAIN_CONTEXTS = [
    re.compile(rf"""(?ai){_NAME}["']?[ \t]*+(?:=>|:=|[:=])[ \t]*+{_VALUE}"""),
    re.compile(rf"(?ai)--{_NAME}[ \t]++{_VALUE}"),
    re.compile(r"://[^\s/:@]*+:([^\s/@]++)@"),
]
_POSSIBLE_CONTEXTS = [re.compile(rf"(?ai)(?:{_NAME} (?:is|was):?|bearer) ++{_VALUE}")]

# Every text with a finding matches this prefilter, so only matching texts need a row-by-row scan.
_PREFILTER_PATTERN = f"(?i:{_NAME}|bearer)|://[^ /@]*@|AKIA|[0-9a-f]{{24}}"

# Placeholders and variable references, which are not actual credentials.
_PLACEHOLDER = re.compile(
    r"\$\{.*|\$[A-Z_]+|\{\{.*|%\(?\w+[%)]s?|<.*>|\[.*\]|[\w.]+[(\[]|[\w.]+\(.*\)|[xX*.#_-]+"
    r"|(?i:(?:your|example|dummy|placeholder|redacted)[a-z_ -]*)"
)

# Passwords ranked ahead of all corpus words in the dictionary, most common first.
COMMON_PASSWORDS = """
    123456 password 123456789 12345678 qwerty abc123 111111 letmein admin welcome monkey dragon iloveyou football
    baseball master sunshine princess shadow superman batman trustno1 login hunter secret changeme summer winter
    spring autumn freedom whatever starwars computer internet hello love test guest root pass default
""".split()

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "guess_cost": pa.float64(),
    }
)
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    guess_cost: float | None = None


def find_secrets(
    docs: DataFrame,
    dictionary_words: int = DICTIONARY_WORDS,
    strong_cost: float = STRONG_COST,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` (``kind``, ``start``, ``end``, ``guess_cost``) from ``scan_text`` per row.

    The attack dictionary is ``COMMON_PASSWORDS`` followed by the ``dictionary_words`` most frequent words in the
    corpus. A null text has no spans. Duplicate rows and rows with a null id are scanned like any other, and other
    columns are ignored.
    """
    texts = select_ids_and_texts(docs)
    dictionary = dict.fromkeys(
        [*COMMON_PASSWORDS, *get_frequent_words(texts, dictionary_words)]
    )
    word_ranks = docs.sparkSession.sparkContext.broadcast(
        {word: rank for rank, word in enumerate(dictionary, 1)}
    )

    def scan_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in batches.iter_batch_slices(record_batches):
            findings = [[]] * len(batch)
            for row_index in np.flatnonzero(
                pc.match_substring_regex(batch_texts, _PREFILTER_PATTERN)
            ):
                findings[row_index] = scan_text(
                    batch_texts[row_index].as_py(), word_ranks.value, strong_cost
                )
            yield pa.record_batch(
                [batch["doc_id"], pa.array(findings, pa.list_(_SPAN_TYPE))],
                _RESULT_SCHEMA,
            )

    return texts.mapInArrow(scan_partition, from_arrow_schema(_RESULT_SCHEMA))


def scan_text(
    text: str, word_ranks: Mapping[str, int], strong_cost: float = STRONG_COST
) -> list[Finding]:
    """Return the findings in ``text``, sorted by start offset and then ``KINDS`` order. Offsets are in code points.

    Spans of a base kind cover the full regex match. Other spans cover a value in a credential context: a
    ``credential`` takes at least ``10 ** strong_cost`` guesses. A lower-cost value is a ``weak_credential``, unless
    its context may be prose or it is a single ordinary word. Placeholders and variable references are neither.
    """
    findings = [
        Finding(kind, *match.span())
        for kind, pattern in _TOKEN_PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    assignments = (
        match
        for match in _ASSIGNMENT.finditer(text)
        if len(match[1]) >= MIN_VALUE_LENGTH
    )
    findings += [Finding("assign", *match.span()) for match in assignments]
    for (start, end), is_certain in _find_credential_values(text).items():
        value = text[start:end]
        segments = guess_cost.find_min_cost_segments(value, word_ranks)
        cost = sum(segment.cost for segment in segments)
        is_plain_word = (
            value.isalpha()
            and [s.kind for s in segments] == ["word"]
            and value.lower() not in COMMON_PASSWORDS
        )
        if cost >= strong_cost and (is_certain or not value.isalpha()):
            findings.append(Finding("credential", start, end, cost))
        elif is_certain and not is_plain_word:
            findings.append(Finding("weak_credential", start, end, cost))
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def get_frequent_words(texts: DataFrame, limit: int) -> list[str]:
    """Return the ``limit`` most frequent alphabetic words, lowercased, breaking ties alphabetically."""

    def count_words(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, batch_texts in batches.iter_batch_slices(record_batches):
            words = Words.of(batch_texts)
            normalised = pc.utf8_lower(pc.ascii_trim(words.vocabulary, ".,;:!?()\"'"))
            batch_counts = pa.record_batch(
                {"word": normalised.cast(pa.string()), "n": np.bincount(words.codes)}
            )
            yield batch_counts.filter(pc.utf8_is_alpha(normalised))

    counts = texts.select("text").mapInArrow(count_words, "word string, n bigint")
    candidates = counts.where(
        length("word").between(
            guess_cost.MIN_PATTERN_LENGTH, guess_cost.MAX_PATTERN_LENGTH
        )
    )
    ranked = add_row_positions(
        candidates.groupBy("word").agg(F.sum("n").alias("n")), [], [desc("n"), "word"]
    )
    return [
        word
        for _, word in sorted(
            ranked.where(col("position") < limit).select("position", "word").collect()
        )
    ]


def _find_credential_values(text: str) -> dict[tuple[int, int], bool]:
    """Map the span of each candidate credential to whether its context is high-confidence."""
    candidates = {}
    for is_certain, patterns in (
        (False, _POSSIBLE_CONTEXTS),
        (True, _CERTAIN_CONTEXTS),
    ):
        for match in (
            match for pattern in patterns for match in pattern.finditer(text)
        ):
            start, end = match.span(match.lastindex)
            if end == match.end():
                end = start + len(text[start:end].rstrip("."))
            if end - start >= MIN_VALUE_LENGTH and not _PLACEHOLDER.fullmatch(
                text, start, end
            ):
                candidates[start, end] = is_certain
    return candidates
