"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree.

Notices are matched to templates by the cosine similarity of sparse TF-IDF vectors, computed as a join on terms.
IDF comes from the number of licences that use a term, so a file's result does not depend on the other files scanned.
A notice embedded in a longer line or sentence is matched using a token window of its template's length.
Only built-in functions are used, and only the fixed templates are broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    map_from_entries,
    max_by,
    md5,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from rarecast.functions.shapes import alias_columns
from rarecast.llm import spans
from rarecast.llm.licence_templates import RIGHTS_RESERVED, TEMPLATES
from rarecast.runtime import checkpoint, create_small_dataframe, repartition_if_small

MIN_SIMILARITY = 0.7
UNRECOGNISED = "NOASSERTION"

_LICENCE_FILE = (
    r"(?i)^(?:(?:un)?licen[sc]e|copying)(?:-[a-z0-9.-]*)?(?:\.(?:txt|md|rst|lesser))?$"
)
_LICENCE_KEYWORD = (
    r"(?i)licen[sc]|r(?:ights\W++reserved|eleased\W++under|edistribut)|p(?:ublic\W++domain|ermission)"
    r"|creative\W++commons|neighbou?ring\W++rights"
)
_SENTENCE_BREAK = r"[.!?]\s++(?![0-9])"
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;-]*+\n"
_COMMENT_BLOCK = r"(?md)(?:^[ \t]*+(?:#|//|/?\*|--|;).*+\n?)++"
_TERM = r"\p{L}[\p{L}0-9]*+|[0-9]++(?:\.[0-9]++)?"
_ANY_WIDTH = 0


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the applicable licence for each row of ``files`` (``doc_id``, ``repo``, ``path``, ``text``).

    The result has ``doc_id``, ``repo``, ``path``, ``licence``, ``similarity``, ``licence_path`` (the file that
    declares the licence) and ``origin``, which is one of:

    - ``own``: a passage anywhere in the file matches one of the ``templates`` (pairs of licence and text) with at
      least ``min_similarity``. Licence grants rank above "all rights reserved", then matches rank by similarity.
      Sentences and token windows are the fallback when no whole line, paragraph, comment or licence file matches.
    - ``inherited``: the licence comes from the nearest enclosing directory in the same repository that has a licence
      file. A licence file that matches no template yields ``UNRECOGNISED`` and still overrides those further up.
    - ``none``: no licence was found, and the other licence columns are null.

    Remaining ties are broken alphabetically by licence and path. Null text is treated as empty. Files with a null
    repository or path are excluded from inheritance. Duplicate rows are preserved, and other columns are ignored.
    """
    parsed_files = checkpoint(_parse_files(files))
    notices = _match_templates(
        parsed_files.select("notice_hash", "passages"), templates, min_similarity
    )
    unrecognised = struct(
        *alias_columns(licence=UNRECOGNISED, similarity=lit(None).cast("double"))
    )
    notice = coalesce("notice", when(col("is_licence_file"), unrecognised))
    own_finding = notice.withField("licence_path", col("path"))
    matched = parsed_files.drop("passages").join(
        checkpoint(notices), "notice_hash", "left"
    )
    with_own = checkpoint(
        matched.select(
            "doc_id",
            "repo",
            "path",
            "folder",
            "is_licence_file",
            own_finding.alias("own"),
        )
    )
    resolved = with_own.join(
        checkpoint(_resolve_inherited_licences(with_own)), ["repo", "folder"], "left"
    )
    origin = (
        when(col("own").isNotNull(), "own")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    findings = resolved.withColumns(
        {"finding": coalesce("own", "inherited"), "origin": origin}
    )
    return findings.select("doc_id", "repo", "path", "finding.*", "origin")


def _parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's path and replace its text with the passages that may declare a licence."""
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    is_licence_file = coalesce(
        substring_index("path", "/", -1).rlike(_LICENCE_FILE), lit(False)
    )
    parsed_files = repartition_if_small(
        files.select("doc_id", "repo", "path", "text")
    ).select(
        "doc_id",
        "repo",
        "path",
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias("folder"),
        is_licence_file.alias("is_licence_file"),
        _extract_passages(col("text"), is_licence_file).alias("passages"),
    )
    return parsed_files.withColumn("notice_hash", md5(to_json("passages")))


def _extract_passages(text: Column, is_licence_file: Column) -> Column:
    """Return the lines, paragraphs, comment blocks and full licence file text that contain a licence keyword."""
    passages = concat(
        split(text, "\n"),
        split(text, _PARAGRAPH_BREAK),
        regexp_extract_all(text, lit(_COMMENT_BLOCK), 0),
        array(when(is_licence_file, text)),
    )
    return when(
        text.rlike(_LICENCE_KEYWORD),
        array_distinct(
            F.filter(passages, lambda passage: passage.rlike(_LICENCE_KEYWORD))
        ),
    )


def _match_templates(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best ``notice`` (``licence``, ``similarity``) per ``notice_hash``, scoring duplicates only once."""
    notices = files.filter("passages IS NOT NULL").dropDuplicates(["notice_hash"])
    templates_df = _tokenize_templates(files.sparkSession, templates)
    passages = _with_excerpts(
        notices.select("notice_hash", explode("passages").alias("wording")),
        templates_df,
    )
    key_cols = ["notice_hash", "passage", "is_excerpt", "width"]
    term_freqs = _term_frequencies(
        passages.distinct().withColumn("passage", xxhash64("words")), key_cols
    )
    weighted = term_freqs.join(
        broadcast(_template_postings(templates_df, templates)),
        ["term", "width"],
        "left",
    )
    weight = col("tf") * coalesce("idf", lit(1.0))
    known_term = when(
        col("idf").isNotNull(), struct(weight.alias("weight"), "postings")
    )
    vectors = weighted.groupBy(*key_cols).agg(
        sqrt(F.sum(weight * weight)).alias("norm"),
        sqrt(F.sum(known_term["weight"] ** 2)).alias("known_norm"),
        collect_list(known_term).alias("terms"),
    )
    # By the Cauchy-Schwarz inequality, the fraction of the norm on template terms is an upper bound on the cosine.
    candidates = vectors.filter(
        F.round(col("known_norm") / col("norm"), 9) >= min_similarity
    )
    term_matches = candidates.select(*key_cols, "norm", inline("terms")).select(
        "*", inline("postings")
    )
    cosine = F.round(F.sum(col("weight") * col("unit_weight") / col("norm")), 9).alias(
        "similarity"
    )
    coverage_cols = alias_columns(
        of_terms=F.sum("term_share"), of_versions=F.sum("version_share")
    )
    scores = term_matches.groupBy(*key_cols, "template", "licence", "has_version").agg(
        cosine, *coverage_cols
    )
    # A window may contain a licence name by chance, or end just before the version that distinguishes two licences.
    has_coverage = (F.round("of_terms", 9) >= 0.5) & (
        ~col("has_version") | (F.round("of_versions", 9) == 1)
    )
    matches = scores.filter(
        (col("similarity") >= min_similarity)
        & ((col("width") == _ANY_WIDTH) | has_coverage)
    )
    notice = struct("licence", "similarity")
    sort_key = struct(
        col("licence") == RIGHTS_RESERVED, "is_excerpt", _finding_sort_key(notice)
    )
    return matches.groupBy("notice_hash").agg(min_by(notice, sort_key).alias("notice"))


def _with_excerpts(passages: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the ``words`` of each passage, its sentences with a licence keyword, and the windows around keywords.

    Each window is aligned on the keyword's position in a template, and is compared only with templates of its ``width``.
    """
    bounds_by_keyword = _keyword_window_bounds(templates_df)

    def build_candidate(
        words: Column, is_excerpt: bool, width: Column | int = _ANY_WIDTH
    ) -> Column:
        return struct(*alias_columns(words=words, is_excerpt=is_excerpt, width=width))

    def build_passage_and_windows(words: Column) -> Column:
        def extract_windows(word: Column, position: Column) -> Column:
            def slice_window(bounds: Column) -> Column:
                start = greatest(position - bounds["before"], lit(0))
                return build_candidate(
                    F.slice(words, start + 1, bounds["width"]), True, bounds["width"]
                )

            return transform(
                try_element_at(
                    bounds_by_keyword, replace(word, lit("licenc"), lit("licens"))
                ),
                slice_window,
            )

        return concat(
            array(build_candidate(words, False)),
            flatten(array_compact(transform(words, extract_windows))),
        )

    keyword_sentences = F.filter(
        split("wording", _SENTENCE_BREAK),
        lambda sentence: sentence.rlike(_LICENCE_KEYWORD),
    )
    sentence_candidates = transform(
        keyword_sentences, lambda sentence: build_candidate(_tokenize(sentence), True)
    )
    candidates = concat(
        spans.let(_tokenize(col("wording")), build_passage_and_windows),
        sentence_candidates,
    )
    return passages.select("notice_hash", inline(candidates))


def _keyword_window_bounds(templates_df: DataFrame) -> Column:
    """Map each template keyword to pairs of its token offset (``before``) and the template's length (``width``)."""
    tokens = templates_df.select("words", posexplode("words").alias("before", "word"))
    word = col("word")
    next_word = get("words", col("before") + 1)
    keywords = tokens.filter(
        word.rlike(_LICENCE_KEYWORD)
        | concat_ws(" ", word, next_word).rlike(f"^(?:{_LICENCE_KEYWORD})")
    )
    bounds = struct("before", size("words").alias("width"))
    per_word = keywords.groupBy("word").agg(collect_set(bounds).alias("frames"))
    bounds_json = per_word.agg(
        to_json(map_from_entries(collect_list(struct("word", "frames"))))
    ).first()[0]
    return from_json(
        lit(bounds_json), "map<string, array<struct<before: int, width: int>>>"
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM), 0)


def _term_frequencies(df: DataFrame, key_cols: list[str]) -> DataFrame:
    terms = df.select(*key_cols, explode("words").alias("term"))
    return terms.groupBy(*key_cols, "term").agg((1 + log(count("*"))).alias("tf"))


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_small_dataframe(
        spark, rows, "template int, licence string, wording string"
    ).coalesce(1)
    return templates_df.withColumn("words", _tokenize(col("wording"))).withColumn(
        "n_words", size("words")
    )


def _template_postings(
    templates_df: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index by ``term`` and ``width``, with ``idf`` and ``postings`` of L2-normalised weights."""
    n_licences = len({licence for licence, _ in templates})
    template_window = Window.partitionBy("template")
    licence_freq = size(collect_set("licence").over(Window.partitionBy("term")))
    term_freqs = _term_frequencies(templates_df, ["template", "licence", "n_words"])
    weight = col("tf") * col("idf")
    is_version = col("term").rlike("[0-9]")
    posting_cols = {
        "unit_weight": weight / sqrt(F.sum(weight * weight).over(template_window)),
        "term_share": 1 / count("*").over(template_window),
        "version_share": when(
            is_version, 1 / count_if(is_version).over(template_window)
        ),
        "has_version": bool_or(is_version).over(template_window),
    }
    weighted = term_freqs.withColumn(
        "idf", 1 + log(n_licences / licence_freq)
    ).withColumns(posting_cols)
    widths = templates_df.select(
        explode(array("n_words", lit(_ANY_WIDTH))).alias("width")
    ).distinct()
    posting = when(
        col("width").isin(col("n_words"), _ANY_WIDTH),
        struct("template", "licence", *posting_cols),
    )
    per_width = weighted.crossJoin(broadcast(widths)).groupBy("term", "width", "idf")
    return per_width.agg(collect_list(posting).alias("postings"))


def _finding_sort_key(finding: Column) -> Column:
    """Return a sort key that orders the highest-priority finding first."""
    licence = finding["licence"]
    return struct(
        licence == UNRECOGNISED,
        licence == RIGHTS_RESERVED,
        -finding["similarity"],
        licence,
    )


def _resolve_inherited_licences(files: DataFrame) -> DataFrame:
    """Resolve each directory's inherited licence by joining directories, rather than files, to their ancestors."""
    own_finding = col("own")
    folder = col("folder")
    repo_files = files.filter("repo IS NOT NULL AND folder IS NOT NULL")
    best_finding = min_by(
        own_finding, struct(_finding_sort_key(own_finding), own_finding["licence_path"])
    ).alias("stated")
    folder_licences = checkpoint(
        repo_files.filter("is_licence_file")
        .groupBy("repo", folder.alias("ancestor"))
        .agg(best_finding)
    )
    ancestors = transform(
        sequence(lit(0), size(folder)), lambda depth: F.slice(folder, 1, depth)
    )
    folder_ancestors = (
        repo_files.select("repo", "folder")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    nearest_finding = max_by("stated", size("ancestor")).alias("inherited")
    return (
        folder_ancestors.join(folder_licences, ["repo", "ancestor"])
        .groupBy("repo", "folder")
        .agg(nearest_finding)
    )
