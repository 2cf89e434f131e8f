import random
import re

import pytest

from foreglass.llm import queries, sql
from foreglass.llm.license_rules import RULES, Rule
from foreglass.llm.license_scan import scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, documents, get_sorted_ids
from tests.support import assert_same_rows, get_query_plan, run_sql, collect_tuples

LICENSE_STATEMENTS = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "GNU Lesser General Public License v2.1": ["gpl", "lgpl-2.1"],
    "GNU Affero General Public Licence": ["agpl"],
    "CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "This is not released under the MIT License.": ["disclaimed"],
    "Either the MIT license or the 3-clause BSD license": ["bsd-3-clause", "mit"],
    "Copyright (c) 2019. Tous droits réservés.": ["copyright", "reserved"],
    "Er kommt mit der general public, via cc, by bus": ["cc-by"],
    "An Apache helicopter, a general public licensee and all rights reservedé": [],
}


def build_minimal_match(pattern: str) -> str:
    """Build a phrase matching the pattern, omitting optional parts and always taking the first alternative."""
    phrase = re.sub(r"\[(.)[^]]*]", r"\1", pattern.replace(r"\d", "0").replace("#", ""))
    while "(" in phrase:
        phrase = re.sub(
            r"\(([^()|]*)[^()]*\)([?*]|\{0,\d+})?",
            lambda match: "" if match[2] else match[1],
            phrase,
        )
    return re.sub(r".\?", "", phrase)


def ungated_scan(text: str) -> list[tuple]:
    """Try every rule at every word without prefiltering, then resolve overlaps by comparing all pairs of matches."""
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())
    matches = []
    for keyword_position in range(len(words)):
        marked = " ".join(
            "#" * (position == keyword_position) + word
            for position, word in enumerate(words)
        )
        for rule_index, rule in enumerate(RULES):
            if match := re.search(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", marked):
                matches.append(
                    (
                        marked.count(" ", 0, match.start()),
                        marked.count(" ", 0, match.end()) + 1,
                        rule_index,
                    )
                )

    def suppresses(other, candidate):
        priority_diff = RULES[other[2]].priority - RULES[candidate[2]].priority
        contains = (
            other[0] <= candidate[0]
            and candidate[1] <= other[1]
            and (other[:2] != candidate[:2] or other[2] < candidate[2])
        )
        overlap = other[0] < candidate[1] and candidate[0] < other[1]
        return (
            overlap
            and not RULES[other[2]].firm
            and (priority_diff > 0 or priority_diff == 0 and contains)
        )

    return sorted(
        candidate
        for candidate in matches
        if RULES[candidate[2]].firm
        or not any(suppresses(other, candidate) for other in matches)
    )


def test_prefiltered_windowed_scan_matches_brute_force(spark):
    rng = random.Random(0)
    phrases = [
        *LICENSE_STATEMENTS,
        *LICENSE_STATEMENTS,
        *(build_minimal_match(rule.pattern) for rule in RULES),
    ]
    separators = [
        " ",
        " ",
        " version 2 ",
        " not licensed under the ",
        " gnu ",
        " license ",
    ]
    texts = [
        "".join(rng.choice(separators) + phrase for phrase in rng.sample(phrases, 5))
        for _ in range(40)
    ]
    scanned = collect_tuples(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "findings"
    )
    assert [[finding[:3] for finding in findings] for _, findings in scanned] == list(
        map(ungated_scan, texts)
    )


def test_sixty_word_rule_matches(spark):
    rules = [
        Rule("spelled", "word " * 59 + "#end", 50),
        Rule("counted", "#start( [a-z]+){59}", 50),
    ]
    docs = documents(
        spark,
        enumerate(
            ["word " * 59 + "end", "start" + " word" * 59, "start" + " word" * 58]
        ),
    )
    assert collect_tuples(scan_licenses(docs, rules), "doc_id", "labels") == [
        (0, ["spelled"]),
        (1, ["counted"]),
        (2, []),
    ]


@pytest.mark.parametrize(
    "pattern",
    ["(very )*#long", "#long .+", "#long( x){2,}", r"#long [^x]*", r"#long \p{Z}+"],
)
def test_rejects_rule_with_unbounded_match_length(spark, pattern):
    with pytest.raises(ValueError, match="upper bound"):
        scan_licenses(documents(spark, []), [Rule("label", pattern, 50)])


def test_statements_get_most_specific_labels(spark):
    scanned = collect_tuples(
        scan_licenses(documents(spark, enumerate(LICENSE_STATEMENTS))),
        "doc_id",
        "labels",
        "score",
    )
    assert [labels for _, labels, _ in scanned] == list(LICENSE_STATEMENTS.values())
    assert [scanned[row][2] for row in (0, 1, -2, -1)] == [0.8, 0.95, 0.5, 0.0]


def test_every_rule_labels_its_minimal_match(spark):
    phrases = [build_minimal_match(rule.pattern) for rule in RULES]
    labels_by_doc = dict(
        collect_tuples(
            scan_licenses(documents(spark, enumerate(phrases))), "doc_id", "labels"
        )
    )
    assert len(RULES) > 200
    assert [
        phrase
        for i, phrase in enumerate(phrases)
        if RULES[i].label not in labels_by_doc[i]
    ] == []


def test_priority_containment_and_order_resolve_overlaps(spark):
    rules = [
        Rule("short", "#b c", 50),
        Rule("long", "a #b c", 50),
        Rule("same", "a b #c", 50),
        Rule("beside", "c #d", 50),
        Rule("strong", "#(d|x) e", 70),
        Rule("firm", "#b", 10, firm=True),
    ]
    scanned = scan_licenses(
        documents(spark, enumerate(["b c", "a b c", "z a b c d", "b c d e"])), rules
    )
    actual = [
        [(finding.start, finding.stop, finding.label) for finding in findings]
        for _, findings in collect_tuples(scanned, "doc_id", "findings")
    ]
    assert actual == [
        [(0, 1, "firm"), (0, 2, "short")],
        [(0, 3, "long"), (1, 2, "firm")],
        [(1, 4, "long"), (2, 3, "firm"), (3, 5, "beside")],
        [(0, 1, "firm"), (0, 2, "short"), (2, 4, "strong")],
    ]


@pytest.mark.parametrize(
    "pattern", ["no keyword", "#two #keywords", "#licen[sc]e", "#gpls?", "#it 's"]
)
def test_rule_requires_one_whole_keyword(spark, pattern):
    with pytest.raises(ValueError, match="one whole keyword"):
        scan_licenses(documents(spark, []), [Rule("label", pattern, 50)])


def test_edge_case_rows_and_text_with_many_notices(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{dict(EDGE_CASE_ROWS)[8]} ALL\nRights_reserved"),
        (21, "cc by " * 20_000),
    ]
    scanned = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "n_words", "findings.start", "score"
    )
    scanned = collect_tuples(scanned)
    assert get_sorted_ids(scanned) == get_sorted_ids(rows) and {
        (2, 0, 0.0),
        (3, 0, 0.0),
    } <= {row[:2] + row[3:] for row in scanned}
    assert [row[:3] for row in scanned if row[2]] == [
        (20, 170_003, [170_000, 170_000]),
        (21, 40_000, list(range(0, 40_000, 2))),
    ]


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_agrees_with_sql_without_python_udfs_or_shuffle(spark, tables):
    result = queries.license_labels(spark, tables)
    expected = run_sql(tables, sql.LICENSE_BASE_PHRASES)
    assert_same_rows(result.select(*expected.column_names), expected)
    assert set(collect_tuples(result, "base_labels", "labels")) >= {
        ("", "mit"),
        ("gpl", "gpl,gpl-3.0"),
        ("", ""),
    }
    assert not re.search("Python|Arrow|Exchange", get_query_plan(result))
