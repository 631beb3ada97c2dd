"""Tests for license detection on synthetic documents and against a brute-force search without pruning."""

import random
import re

import pytest

from staylens.llm import queries
from staylens.llm.license_templates import TEMPLATES
from staylens.llm.licenses import scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.compare import physical_plan, collect_sorted_rows

FULL_TEXTS = dict(reversed(TEMPLATES))


def test_each_template_matches_only_its_own_license(spark):
    docs = documents(
        spark,
        [
            (doc_id, f"Before. {template} After.")
            for doc_id, (_, template) in enumerate(TEMPLATES)
        ],
    )
    actual = collect_sorted_rows(
        scan_licenses(docs).selectExpr(
            "doc_id", "license", "dice", "size(matches) AS matches"
        )
    )
    assert actual == [
        (doc_id, name, 1.0, 1) for doc_id, (name, _) in enumerate(TEMPLATES)
    ]


def test_matching_tolerates_formatting_spelling_and_small_edits(spark):
    texts = [
        "/*\n * "
        + FULL_TEXTS["MIT"].replace("\n", "\n * ").upper()
        + "\n */\n"
        + LONG_TEXT,
        FULL_TEXTS["BSD-3-Clause"].replace(
            "the copyright holder", "Example Widgets Incorporated"
        ),
        LONG_TEXT + " Released under the MIT licence",
        "All rights reserved. Parts are licensed under CC BY-SA 4.0, and the code under the MIT License.",
        "She parked under the bridge; her license and all rights were intact.",
        FULL_TEXTS["MIT"][:400],
    ]
    rows = (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    multiple_licenses = ["CC-BY-SA-4.0", "MIT", "LicenseRef-All-Rights-Reserved"]
    names = [[match.license for match in row.matches] for row in rows]
    assert names == [["MIT"], ["BSD-3-Clause"], ["MIT"], multiple_licenses, [], []]
    assert 0.9 < rows[1].dice < 1 and rows[2].matches[0][-2:] == (60_002, 60_005)


def test_detects_license_from_spdx_identifier(spark):
    tags = {
        "MIT": "MIT",
        "MIT-0": "MIT-0",
        "GPL-2.0-or-later": "GPL-2.0",
        "Zlib OR MIT": "Zlib",
        "LGPL-2.0": None,
    }
    docs = documents(
        spark,
        [
            (doc_id, f"// SPDX-License-Identifier: {tag}\nint x;")
            for doc_id, tag in enumerate(tags)
        ],
    )
    assert collect_sorted_rows(scan_licenses(docs), "doc_id", "license") == list(
        enumerate(tags.values())
    )


def test_detects_all_licenses_in_spdx_expression(spark):
    expressions = {
        "MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "(GPL-2.0-or-later WITH Linux-syscall-note) OR BSD-3-Clause": [
            "BSD-3-Clause",
            "GPL-2.0",
        ],
        "LicenseRef-Own AND (ISC OR MIT-0) and Zlib */": ["ISC", "MIT-0", "Zlib"],
        "ISC\nor MIT, where she studied": ["ISC"],
        "ISC, written at Caltech or MIT": ["ISC"],
    }
    texts = [
        f"Harvard or MIT // SPDX-License-Identifier: {expression}"
        for expression in expressions
    ]
    rows = (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [sorted(match.license for match in row.matches) for row in rows] == list(
        expressions.values()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_search_matches_brute_force(spark, threshold):
    def best_dice(words):
        bigrams = list(zip(words, words[1:]))
        hits = [i for i, bigram in enumerate(bigrams) if bigram in template_bigrams]
        passages = (
            set(bigrams[start : max(i for i in hits if i < start + 12) + 1])
            for start in hits
        )
        best = max(
            (
                2
                * len(passage & template_bigrams)
                / (len(passage) + len(template_bigrams))
                for passage in passages
            ),
            default=0,
        )
        return pytest.approx(best if best >= threshold else 0)

    template = list("abcdefghijkl")
    rng = random.Random(1)
    template_bigrams = set(zip(template, template[1:]))
    suffixes = ((template * 2)[rng.randrange(20) :] for _ in range(200))
    texts = [
        [word if rng.random() < 0.85 else rng.choice("abxy") for word in suffix]
        for suffix in suffixes
    ]
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    result = scan_licenses(docs, [("made-up", " ".join(template))], threshold)
    assert collect_sorted_rows(result, "doc_id", "dice") == list(
        enumerate(map(best_dice, texts))
    )


def test_edge_case_rows_match_no_license(any_spark):
    docs = with_conflicting_columns(documents(any_spark, make_edge_case_rows()))
    assert collect_sorted_rows(scan_licenses(docs), "license", "dice") == [
        (None, 0.0)
    ] * len(make_edge_case_rows())
    assert scan_licenses(docs.limit(0)).isEmpty()


def test_detects_sample_licenses_without_udfs_or_shuffles(spark, sample_folder):
    result = queries.document_licenses(spark, sample_folder)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result))
    keywords = {
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "by-nc",
        "GPL-3.0": "gnu general",
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "mit license",
    }
    docs = collect_sorted_rows(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, ",".join(name for name in keywords if keywords[name] in text.lower()))
        for doc_id, text in docs
    ]
    assert collect_sorted_rows(result, "doc_id", "licenses") == expected
