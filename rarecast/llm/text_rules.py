"""Document-level statistics used by the quality rules.

Words are delimited by ASCII whitespace. A null text has no words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rarecast.functions.arrays import mix_hash64
from rarecast.llm import batches
from rarecast.llm.batches import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a five-word window that the text holds more than once",
    "n_lines": "lines with a word",
    "n_upper_words": "words of three or more characters whose letters are all capitals",
    "n_letterless_words": "words without a letter",
    "n_echo_words": "words that equal the word before them",
}


def compute_rule_statistics(texts: pa.LargeStringArray) -> dict[str, np.ndarray]:
    """Compute all ``STATISTICS`` for each text."""
    words = Words.of(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_symbols": _count_symbols(texts),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_upper_words": words.total(
            np.asarray(pc.utf8_is_upper(words.vocabulary)) & (lengths >= 3)
        ),
        "n_letterless_words": words.counts
        - words.total(pc.match_substring_regex(words.vocabulary, r"\pL")),
        "n_echo_words": _count_adjacent_duplicates(words),
    }


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = batches.utf8_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return _count_per_text(np.flatnonzero(is_symbol[data]), offsets)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    is_non_blank = ~np.asarray(pc.ascii_is_space(lines.vocabulary))
    keys = (batches.offsets_to_parent_indices(lines.offsets) << 32 | lines.codes)[
        is_non_blank[lines.codes]
    ]
    return lines.total(is_non_blank), np.bincount(
        batches.sorted_distinct(keys) >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_word_hashes = mix_hash64(
        batches.offsets_to_parent_indices(words.offsets) << 32 | words.codes
    )
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = batches.hash_windows(text_word_hashes, REPEAT_WINDOW)[starts]
    sorted_hashes = np.sort(window_hashes)
    repeat_starts = starts[
        np.asarray(
            pc.is_in(
                window_hashes,
                pa.array(sorted_hashes[~batches.run_start_mask(sorted_hashes)]),
            )
        )
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return _count_per_text(np.flatnonzero(is_repeated), words.offsets)


def _count_adjacent_duplicates(words: Words) -> np.ndarray:
    starts = words.window_starts(2)
    return _count_per_text(
        starts[words.codes[starts] == words.codes[starts + 1]], words.offsets
    )


def _count_per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the positions that fall within each text. ``positions`` must be sorted in ascending order."""
    return np.diff(np.searchsorted(positions, offsets))
