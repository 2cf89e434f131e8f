"""License detection with ordered signature rules, using only Spark SQL expressions and no shuffle.

Each text is tokenised once, and keywords are found with one set lookup per word. At each keyword, only that keyword's
patterns are evaluated, and only on the surrounding words. Cost therefore scales with text length, not rule count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    expr,
    lit,
)

from foreglass.llm.license_rules import RULES, Rule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(docs_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each row and return ``doc_id``, ``n_words``, ``findings``, their sorted distinct ``labels`` and ``score``.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. Each finding is a struct of
    ``start`` and ``stop`` (zero-based word offsets, ``stop`` exclusive), the ``rule`` index, ``label``, ``priority``
    and ``firm``, sorted by those fields in order. Rules that can match an unbounded number of words are rejected.

    A match is suppressed by an overlapping match of higher priority, or by an enclosing match of equal priority.
    For equal spans and priorities, the earlier rule is kept. The score is the highest remaining priority divided by
    100. Null or blank text has no words, no findings and a score of 0.
    """
    scanned_df = docs_df.select("doc_id", expr(_scan_sql(rules)).alias("scan")).select(
        "doc_id", "scan.*"
    )
    score = coalesce(array_max("findings.priority"), lit(0)) / 100
    return scanned_df.withColumns(
        {"labels": distinct_labels(col("findings")), "score": score}
    )


def distinct_labels(findings: Column) -> Column:
    """Return the sorted, distinct labels from an array of findings."""
    return array_sort(array_distinct(findings["label"]))


def _scan_sql(rules: Sequence[Rule]) -> str:
    exprs_by_keyword = defaultdict(list)
    radius = max(rule.reach for rule in rules)
    for index, rule in enumerate(rules):
        for keyword in rule.keywords:
            exprs_by_keyword[keyword].append(
                f"struct({index} AS rule, r'{rule.label}' AS label, {rule.priority} AS priority, {rule.firm} AS firm, "
                f"regexp_extract(context, r'(?<![^ ])(?:{rule.pattern})(?![^ ])', 0) AS phrase)"
            )
    keywords = ", ".join(f"r'{keyword}'" for keyword in exprs_by_keyword)
    cases = " ".join(
        f"WHEN r'{keyword}' THEN array({', '.join(exprs)})"
        for keyword, exprs in exprs_by_keyword.items()
    )

    words = f"regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), r'{WORD_PATTERN}', 0)"
    keyword_positions = (
        f"filter(sequence(0, size(words)), i -> get(words, i) IN ({keywords}))"
    )
    context = f"""concat_ws(' ',
        slice(words, greatest(i - {radius}, 0) + 1, least(i, {radius})), '#' || words[i], slice(words, i + 2, {radius})
    )"""
    keyword_matches = f"""transform(filter(CASE words[i] {cases} END, tried -> tried.phrase != ''), tried -> struct(
        i - regexp_count(substring_index(tried.phrase, '#', 1), ' ') AS start,
        i + regexp_count(substring_index(tried.phrase, '#', -1), ' ') + 1 AS stop,
        tried.rule AS rule, tried.label AS label, tried.priority AS priority, tried.firm AS firm
    ))"""
    matches = f"transform({keyword_positions}, i -> {_let('context', context, keyword_matches)})"

    # Matches can only overlap if their keywords are close, so the scan stays linear even for texts with many notices.
    nearby_matches = f"flatten(slice(matches, greatest(hit - {2 * radius}, 0) + 1, {4 * radius + 1}))"
    suppression_condition = """NOT rival.firm AND rival.start < own.stop AND own.start < rival.stop AND (
        rival.priority > own.priority
        OR rival.priority = own.priority AND rival.start <= own.start AND own.stop <= rival.stop
            AND (rival.stop - rival.start > own.stop - own.start OR rival.rule < own.rule)
    )"""
    findings = f"""sort_array(flatten(transform(matches, (at_hit, hit) ->
        filter(at_hit, own -> own.firm OR NOT exists({nearby_matches}, rival -> {suppression_condition}))
    )))"""
    result = f"struct(CAST(size(words) AS BIGINT) AS n_words, {_let('matches', matches, findings)} AS findings)"
    return _let("words", words, result)


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``. The optimiser cannot inline it."""
    return f"transform(array({value}), {name} -> {body})[0]"
