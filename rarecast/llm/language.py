"""Language identification by the rank order of a text's most frequent character n-grams (Cavnar and Trenkle, 1994).

An n-gram is one to three lower-case letters, with a space marking a word boundary. It is encoded as a single
integer with 21 bits per character. Frequency ties are broken by that integer.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from rarecast.llm import batches
from rarecast.llm.tables import select_ids_and_texts
from rarecast.operators.ordering import top_n_per_group
from rarecast.runtime import broadcast_with_code, repartition_if_small

PROFILE_SIZE = 400
MAX_LANGUAGES = 500
UNDETERMINED = "und"

_SPACE = ord(" ")
_CHARACTER_BITS = 21


@dataclass(frozen=True)
class LanguageModel:
    """``ranks[i, j]`` is the rank of ``grams[i]`` in the profile of ``languages[j]``, or -1. Both axes are sorted."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    profile_size: int

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, using only its full text. Does not shuffle.

        Predicts the language with the smallest out-of-place distance, breaking ties alphabetically. The score is
        1 minus the ratio of that distance to the maximum possible distance. Texts that are null or have no letters
        get ``UNDETERMINED`` and 0, as do all texts if the model has no languages. Ids may be null or duplicated.
        """
        model = broadcast_with_code(docs.sparkSession, self)

        def predict_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in batches.iter_batch_slices(rows):
                languages, scores = zip(
                    *map(model.value.closest, _normalise_letters(texts))
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
                )

        return select_ids_and_texts(docs).mapInArrow(
            predict_batches, "doc_id bigint, lang_pred string, score double"
        )

    def closest(self, letters: np.ndarray) -> tuple[str, float]:
        ngrams, counts = np.unique(_extract_ngrams(letters), return_counts=True)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.profile_size]]
        indices = np.searchsorted(self.grams, profile).clip(max=len(self.grams) - 1)
        ranks = self.ranks[indices]
        is_known = (self.grams[indices] == profile)[:, None] & (ranks >= 0)
        distances = np.where(
            is_known,
            np.abs(ranks - np.arange(len(profile))[:, None]),
            self.profile_size,
        ).sum(axis=0)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            len(profile) * self.profile_size
        )


def fit(
    examples: DataFrame,
    profile_size: int = PROFILE_SIZE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit an n-gram profile per language from all rows of ``examples`` (``text``, ``lang``) with a non-null ``lang``.

    Duplicate rows are all counted. To bound model size, more than ``max_languages`` languages raises ``ValueError``.
    """
    labelled = repartition_if_small(
        examples.select(col("lang").cast("string"), "text").filter("lang IS NOT NULL")
    )
    counts = labelled.mapInArrow(_count_ngrams, "lang string, gram bigint, n bigint")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = top_n_per_group(
        totals, ["lang"], [desc("n"), "gram"], profile_size, "rank"
    )
    profiles = ranked.limit(max_languages * profile_size + 1).toArrow()
    languages, language_indices = np.unique(
        profiles["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"The examples name more than {max_languages} languages.")
    ngrams, ngram_indices = np.unique(profiles["gram"].to_numpy(), return_inverse=True)
    ranks = np.full(
        (len(ngrams), len(languages)), -1, np.min_scalar_type(-profile_size)
    )
    ranks[ngram_indices, language_indices] = profiles["rank"].to_numpy() - 1
    return LanguageModel(languages.tolist(), ngrams, ranks, profile_size)


def _count_ngrams(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in batches.iter_batch_slices(rows):
        for language in batch["lang"].unique():
            letters = np.concatenate(
                _normalise_letters(texts.filter(pc.equal(batch["lang"], language)))
            )
            ngrams, counts = np.unique(_extract_ngrams(letters), return_counts=True)
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _normalise_letters(texts: pa.Array) -> list[np.ndarray]:
    """Convert each text to lower-case code points, replacing non-letters with spaces and space-padding both ends."""
    padded = [f" {text} " for text in batches.to_python_list(pc.utf8_lower(texts))]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    letters = np.where(
        np.strings.isalpha(code_points.view("<U1")), code_points, np.uint32(_SPACE)
    )
    return np.split(letters, np.cumsum([len(text) for text in padded])[:-1])


def _extract_ngrams(letters: np.ndarray) -> np.ndarray:
    """Return all n-grams that fall within a single word, including its boundary spaces."""
    code_points = letters.astype(np.int64)
    is_letter = letters != _SPACE
    bigrams = code_points[:-1] << _CHARACTER_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CHARACTER_BITS | code_points[2:]
    return np.concatenate(
        [
            code_points[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )
