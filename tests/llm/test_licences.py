import math
import re
import textwrap
from collections import Counter

import pytest

from rarecast.llm import licence_templates, licences
from rarecast.llm.licence_templates import PASSAGES, RIGHTS_RESERVED
from rarecast.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    with_conflicting_columns,
)

MIT = "Released under the MIT License."
GPL = "This work is licensed under the GNU General Public License, version 3."


def run_licence_scan(spark, rows, **options):
    files_df = create_small_dataframe(
        spark, rows, "doc_id bigint, repo string, path string, text string"
    )
    return licences.scan_licences(with_conflicting_columns(files_df), **options)


def compute_reference_similarities(passage):
    def compute_term_frequencies(text):
        terms = re.findall(r"[a-z][a-z0-9]*|[0-9]+(?:\.[0-9]+)?", text.lower())
        return {term: 1 + math.log(count) for term, count in Counter(terms).items()}

    def compute_normalised_tfidf(vector):
        weights = {
            term: tf * (1 + math.log(len(names) / doc_freq.get(term, len(names))))
            for term, tf in vector.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    templates = [
        (name, compute_term_frequencies(text))
        for name, text in licence_templates.TEMPLATES
    ]
    names = {name for name, _ in templates}
    doc_freq = Counter(
        term
        for _, term in {(name, term) for name, vector in templates for term in vector}
    )
    passage_vector = compute_normalised_tfidf(compute_term_frequencies(passage))
    return [
        (
            sum(
                passage_vector.get(term, 0) * weight
                for term, weight in compute_normalised_tfidf(vector).items()
            ),
            name,
        )
        for name, vector in templates
    ]


def test_cosine_similarities_match_reference(spark):
    notices = [
        MIT,
        GPL,
        "licensed under cc by-sa 4.0 by Ann",
        "It is under the Apache license 2.0",
        "A dog licence",
    ]
    rows_by_id = collect_by_doc_id(
        run_licence_scan(
            spark,
            [(doc_id, "r", "f", text) for doc_id, text in enumerate(notices)],
            min_similarity=0.01,
        )
    )
    for doc_id, text in enumerate(notices):
        similarity, name = max(compute_reference_similarities(text))
        assert (rows_by_id[doc_id].licence, rows_by_id[doc_id].similarity) == (
            name,
            pytest.approx(similarity),
        )


def test_detects_standard_passages_in_comments_and_licence_files(spark):
    rows = []
    for name, passage in PASSAGES.items():
        lines = [
            "Copyright 2020 Ann Other",
            "All rights reserved.",
            "",
            *textwrap.wrap(" ".join(passage.split())),
        ]
        rows.append(
            (
                len(rows),
                name,
                "a.py",
                "".join(f"# {line}\n" for line in lines) + generate_text(0, 500),
            )
        )
        rows.append((len(rows), name, "sub/COPYING", "\n".join(lines)))
    assert {
        (row.repo == row.licence, row.origin)
        for row in run_licence_scan(spark, rows).collect()
    } == {(True, "own")}


def test_inherits_nearest_licence_file_in_same_repo(spark):
    expected = {
        ("r", "LICENSE", MIT): ("MIT", "LICENSE", "own"),
        ("r", "COPYING", "unknown terms"): ("NOASSERTION", "COPYING", "own"),
        ("r", "/top.py", None): ("MIT", "LICENSE", "inherited"),
        ("r", "lib/Licence.md", GPL): ("GPL-3.0", "lib/Licence.md", "own"),
        ("r", "./lib//deep/er/a.py", "code"): (
            "GPL-3.0",
            "lib/Licence.md",
            "inherited",
        ),
        ("r", "library/license.py", "a driving licence"): (
            "MIT",
            "LICENSE",
            "inherited",
        ),
        ("r", "lib/b.py", f"{generate_text(0, 9000)}\nAll rights reserved."): (
            RIGHTS_RESERVED,
            "lib/b.py",
            "own",
        ),
        ("r", "vendor/LICENSE", None): ("NOASSERTION", "vendor/LICENSE", "own"),
        ("r", "vendor/c.py", ""): ("NOASSERTION", "vendor/LICENSE", "inherited"),
        ("dual", "LICENSE-MIT", MIT): ("MIT", "LICENSE-MIT", "own"),
        ("dual", "LICENSE-GPL", GPL): ("GPL-3.0", "LICENSE-GPL", "own"),
        ("dual", "d.py", "Licensed under the Frobnitz License."): (
            "GPL-3.0",
            "LICENSE-GPL",
            "inherited",
        ),
        ("other", "lib/e.py", "code"): (None, None, "none"),
        ("r", None, "code"): (None, None, "none"),
        (None, "LICENSE", MIT): ("MIT", "LICENSE", "own"),
        (None, "f.py", "code"): (None, None, "none"),
    }
    actual = (
        run_licence_scan(
            spark, [(doc_id, *file) for doc_id, file in enumerate(expected)]
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licence, row.licence_path, row.origin) for row in actual] == list(
        expected.values()
    )


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    rows = [(None, "r", "a", text) for text in EDGE_CASE_TEXTS] * 2 + [
        (1, "r", "LICENSE", MIT)
    ] * 2
    assert [row.licence for row in run_licence_scan(spark, rows).collect()] == [
        "MIT"
    ] * len(rows)
    assert run_licence_scan(spark, []).collect() == []


def test_detects_notice_embedded_in_other_text(spark):
    # The copyright holders in these notices are fictional.
    expected = {
        "This project is licensed under the MIT License - see the LICENSE.md file for details.": "MIT",
        "// This source code is licensed under the MIT license found in the\n// LICENSE file in the root.": "MIT",
        "Copyright (c) 2019 Acme Corporation. All rights reserved. Licensed under the MIT License. "
        "See License.txt in the project root for license information.": "MIT",
        f"{generate_text(0, 30)}. {MIT} {generate_text(1, 30)}.": "MIT",
        f"{generate_text(0, 99)} licenced under the Apache\nLicence, Version 2.0 {generate_text(1, 99)}": "Apache-2.0",
        f"{generate_text(0, 99)} licensed under the GNU General Public License, version 2 {generate_text(1, 99)}": "GPL-2.0",
        f"{generate_text(0, 99)} MIT students need a driving licence {generate_text(1, 99)}": None,
        f"{generate_text(0, 99)}. Licensed under the Frobnitz License. {generate_text(1, 99)}": None,
    }
    actual = (
        run_licence_scan(
            spark, [(doc_id, "r", "f", text) for doc_id, text in enumerate(expected)]
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licence for row in actual] == list(expected.values())


def test_detects_every_template_within_long_line(spark):
    rows = [
        (
            doc_id,
            name,
            "f",
            " ".join([generate_text(0, 300), *template.split(), generate_text(1, 300)]),
        )
        for doc_id, (name, template) in enumerate(licence_templates.TEMPLATES)
    ]
    assert [
        (row.repo, row.licence)
        for row in run_licence_scan(spark, rows).collect()
        if row.licence != row.repo
    ] == []


def test_every_listed_licence_has_a_passage():
    assert set(licence_templates.NAMES) <= set(PASSAGES)
