"""Remove personal data, and the terms that would still give it away (Sánchez and Batet, 2016).

An entity that occurs in a share ``p`` of the documents carries ``-log p`` of information. A term discloses as much
of that as their pointwise mutual information, which is estimated from counts of whole documents. A term that
discloses too much is replaced by a more general one if that is safe by the same measure, and else removed.

Only built-in functions are used. Counts are added up on the map side, and lookups by entity, term or text join two
stored tables, so that adaptive execution can split a key that is very common.

Every row is treated by its text alone: ids may be null or repeated, and other columns play no part. A null text
has no spans and stays null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    left,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    max_by,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from rarecast.functions.shapes import alias_columns
from rarecast.llm import identifiers, spans
from rarecast.llm.identifiers import EntityKind
from rarecast.llm.tables import select_ids_and_texts, materialise_for_join
from rarecast.runtime import checkpoint, repartition_if_small

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

_TERM = r"[\p{L}\p{N}]++"
_ROUNDING_MARGIN = 1e-9


def leading_characters(term: Column) -> Column:
    """Generalise ``90210`` to ``90*`` and ``zorblat`` to ``zo*``. A short term has no general form."""
    return when(length(term) >= 5, concat(left(term, lit(2)), lit("*")))


@dataclass(frozen=True)
class RedactionPolicy:
    """What to protect, and how strictly.

    A term may disclose less than ``1 / strictness`` of an entity's information. It co-occurs with the entity if it
    stands anywhere in the same text. Every entity is scored, however rare, and every copy of a text counts. A pair is
    put down to chance unless a likelihood-ratio test finds it at the level ``significance``; 1 turns the test off.
    ``generalise`` gives a term's broader form, or null. Revealing terms are treated in the documents that mention
    their entity, and with ``everywhere`` in all others too.
    """

    kinds: Sequence[EntityKind] = identifiers.ENTITY_KINDS
    strictness: float = 1.25
    significance: float = 0.001
    generalise: Callable[[Column], Column] = leading_characters
    everywhere: bool = False


DEFAULT_POLICY = RedactionPolicy()


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Per row ``doc_id`` and its ordered ``spans``, each with ``kind``, ``start``, ``end`` and ``replacement``."""
    joined, found = _with_spans(select_ids_and_texts(docs), policy)
    return joined.select("doc_id", found.alias("spans"))


def sanitise(docs: DataFrame, policy: RedactionPolicy = DEFAULT_POLICY) -> DataFrame:
    """All rows and columns, with the spans of ``text`` replaced. Entities become their kind, such as ``[EMAIL]``."""
    joined, found = _with_spans(
        repartition_if_small(docs.select(struct("*").alias("row"), "text")), policy
    )
    rewritten = joined.select("row", spans.replace(col("text"), found).alias("text"))
    return rewritten.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def find_revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """``entity``, ``term``, the share of the entity's information that it ``discloses``, and its ``replacement``."""
    texts = select_ids_and_texts(docs)
    entities, _, revealing = _compute_disclosure_tables(texts, policy)
    return entities.join(revealing, "circle").select(
        "entity", "term", "discloses", "replacement"
    )


def _with_spans(rows: DataFrame, policy: RedactionPolicy) -> tuple[DataFrame, Column]:
    """Join each row to the replacements for its text, and give the expression for all its spans."""
    replacements = _replacements_by_text(rows.select("text"), policy)
    joined = rows.withColumn("text_hash", xxhash64("text")).join(
        materialise_for_join(replacements), "text_hash", "left"
    )
    text = col("text")
    mapping = col("replacements")

    def add_terms(entities: Column) -> Column:
        def as_span(word: Column) -> Column:
            replacement = try_element_at(mapping, lower(word["value"]))
            return identifiers.span(
                word,
                len(policy.kinds),
                TERM_KIND,
                lit(None).cast("string"),
                replacement,
            )

        terms = F.filter(
            transform(spans.find_matches(text, _TERM), as_span),
            lambda s: s["replacement"].isNotNull(),
        )
        together = spans.let(sort_array(concat(entities, terms)), _drop_covered_terms)
        return when(mapping.isNull(), entities).otherwise(together)

    return joined, spans.let(identifiers.find_entities(text, policy.kinds), add_terms)


def _drop_covered_terms(found: Column) -> Column:
    def sticking_out(covered: Column) -> Column:
        return F.filter(
            found,
            lambda span, i: (span["kind"] != TERM_KIND) | (span["end"] > covered[i]),
        )

    return spans.let(spans.max_preceding_ends(found), sticking_out)


def _replacements_by_text(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """``text_hash`` and a map of ``replacements``. Removal wins if a text's entities disagree about a term."""
    _, pairs, revealing = _compute_disclosure_tables(texts, policy)
    strictest = max_by(
        "replacement", col("replacement") == REDACTION_PLACEHOLDER
    ).alias("replacement")
    if policy.everywhere:
        uses = texts.select(
            xxhash64("text").alias("text_hash"),
            explode(_extract_terms(col("text"))).alias("term"),
        )
        treated = uses.join(
            materialise_for_join(revealing.groupBy("term").agg(strictest)), "term"
        )
    else:
        treated = pairs.join(revealing, ["circle", "term"])
    per_term = treated.groupBy("text_hash", "term").agg(strictest)
    entries = collect_list(struct("term", "replacement"))
    return per_term.groupBy("text_hash").agg(
        map_from_entries(entries).alias("replacements")
    )


def _compute_disclosure_tables(
    texts: DataFrame, policy: RedactionPolicy
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each entity's ``circle``, the pairs of circle and term in each text, and the terms that reveal each circle.

    Entities that stand in exactly the same texts have the same counts, and are scored once, as one circle. So a long
    list of names and addresses does not pair every name with every address.
    """
    n_rows = texts.count()
    text_hash = xxhash64("text").alias("text_hash")
    found = identifiers.find_entities(col("text"), policy.kinds)
    naming = checkpoint(texts.filter(size(found) > 0))
    listed = naming.select(
        text_hash, explode(array_distinct(found["entity"])).alias("entity")
    )
    mentions = checkpoint(
        listed.groupBy("text_hash", "entity").agg(count("*").alias("n_docs"))
    )
    totals = alias_columns(circle=bit_xor("text_hash"), n_entity=F.sum("n_docs"))
    entities = checkpoint(mentions.groupBy("entity").agg(*totals))
    circles = checkpoint(mentions.join(entities, "entity").drop("entity").distinct())

    term = explode(_extract_terms_with_generalisations(col("text"), policy)).alias(
        "term"
    )
    frequencies = checkpoint(
        texts.select(term).groupBy("term").agg(count("*").alias("n_term"))
    )
    uses = (
        naming.select(text_hash, "text")
        .dropDuplicates(["text_hash"])
        .select("text_hash", term)
    )
    pairs = checkpoint(
        _build_candidate_pairs(circles, uses.join(frequencies, "term"), n_rows, policy)
    )
    return entities, pairs, _select_revealing_terms(pairs, n_rows, policy)


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM), 0))


def _extract_terms_with_generalisations(
    text: Column, policy: RedactionPolicy
) -> Column:
    def widen(terms: Column) -> Column:
        return array_union(
            terms, array_compact(transform(terms, lambda term: policy.generalise(term)))
        )

    return spans.let(_extract_terms(text), widen)


def _build_candidate_pairs(
    circles: DataFrame, uses: DataFrame, n_rows: int, policy: RedactionPolicy
) -> DataFrame:
    """Each text's circles, beside those of its terms that are rare enough to reveal them.

    A term shares at most ``n_entity`` documents with an entity, so above ``max_n_term`` it cannot disclose too much.
    """
    limit = col("n_entity") * (n_rows / col("n_entity")) ** (1 - 1 / policy.strictness)
    bounded = circles.withColumn("max_n_term", limit * (1 + _ROUNDING_MARGIN))
    loosest = bounded.groupBy("text_hash").agg(F.max("max_n_term").alias("max_n_term"))
    rare = (
        uses.join(loosest, "text_hash")
        .filter("n_term <= max_n_term")
        .drop("max_n_term")
    )
    return (
        rare.join(bounded, "text_hash")
        .filter("n_term <= max_n_term")
        .drop("max_n_term")
    )


def _select_revealing_terms(
    pairs: DataFrame, n_rows: int, policy: RedactionPolicy
) -> DataFrame:
    counted = pairs.groupBy("circle", "term", "n_entity", "n_term").agg(
        F.sum("n_docs").alias("n_both")
    )
    supported = counted.filter(
        _likelihood_ratio(n_rows) >= NormalDist().inv_cdf(policy.significance / 2) ** 2
    )

    information = log(n_rows / col("n_entity"))
    mutual_information = information + log(col("n_both") / col("n_term"))
    shares = supported.select(
        "circle", "term", try_divide(mutual_information, information).alias("discloses")
    )
    revealing = checkpoint(shares.filter(col("discloses") >= 1 / policy.strictness))

    unsafe = revealing.select(
        "circle", col("term").alias("general"), lit(True).alias("unsafe")
    )
    generalised = revealing.withColumn("general", policy.generalise(col("term")))
    checked = generalised.join(unsafe, ["circle", "general"], "left")
    replacement = coalesce(
        when(col("unsafe").isNull(), col("general")), lit(REDACTION_PLACEHOLDER)
    )
    return checked.select(
        "circle", "term", "discloses", replacement.alias("replacement")
    )


def _likelihood_ratio(n_rows: int) -> Column:
    """The G statistic (Dunning, 1993), which is roughly a squared standard normal if entity and term are unrelated."""
    both, entity, term = (
        col(name).cast("double") for name in ("n_both", "n_entity", "n_term")
    )
    cells = [
        (both, entity * term),
        (entity - both, entity * (n_rows - term)),
        (term - both, (n_rows - entity) * term),
        (n_rows - entity - term + both, (n_rows - entity) * (n_rows - term)),
    ]
    parts = (
        when(seen > 0, seen * log(seen * n_rows / margins)).otherwise(0.0)
        for seen, margins in cells
    )
    return greatest(2 * sum(parts), lit(0.0))
