"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

RULE_STATISTICS = rf"""
WITH split AS MATERIALIZED (
    SELECT doc_id, text, {_WORDS} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS passage
    FROM split),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum(list_transform(words, lambda w: length(w))), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
copies AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM copies
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
split AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM lowered),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        generate_series(1, greatest(len(words) - 4, least(len(words), 1))),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingles
    FROM split),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT partner, reached FROM reachable JOIN links USING (doc_id))
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""
