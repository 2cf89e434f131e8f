"""Quality filtering on text statistics: two fixed rules, then isolation forests instead of hand-tuned thresholds.

An outlier is not always low quality: a chorus gives a good text many duplicate lines. Each feature family therefore has
its own forest and anomaly threshold, and the thresholds are calibrated on labelled data.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    floor,
    greatest,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from foreglass.llm.batches import chunks
from foreglass.llm.hashing import is_repeated, scatter
from foreglass.llm.isolation_forest import IsolationForest
from foreglass.llm.labels import deduplicate_labels
from foreglass.llm.tables import select_id_and_text, sample_by_hash
from foreglass.llm.texts import (
    CHARACTER_START,
    NOT_WHITESPACE,
    TextBuffer,
    byte_class,
    ngrams,
)
from foreglass.operators.arrays import to_matrix
from foreglass.runtime import scratch_tables, materialise_as_parquet

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
WORD_CHARACTER = bytes(
    is_start and is_nonspace
    for is_start, is_nonspace in zip(CHARACTER_START, NOT_WHITESPACE)
)
SYMBOL = byte_class(b"#*$%&|<>")
CAPITAL = byte_class(string.ascii_uppercase.encode())
IN_LINE = byte_class(set(range(256)) - {ord("\n")})

# Each family's features as (numerator, denominator) pairs. Using ratios keeps length alone from looking anomalous.
FAMILIES = {
    "symbols": (("n_symbols", "word_chars"), ("n_symbols", "n_words")),
    "repetition": (("n_repeat_words", "n_words"), ("n_dup_lines", "n_lines")),
    "word_shape": (("word_chars", "n_words"), ("n_capitals", "word_chars")),
}

SCORE_STEPS = 1000
UNCALIBRATED_THRESHOLD = 0.6


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts below, all 0 for null or blank text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: words, and the code points they contain;
    - ``n_symbols`` and ``n_capitals``: characters in ``#*$%&|<>``, and characters in A-Z;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once.
    """

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **_compute_text_statistics(TextBuffer(chunk["text"])),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        compute_partition, ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))
    )


def _compute_text_statistics(texts: TextBuffer) -> dict[str, np.ndarray]:
    words = texts.runs(NOT_WHITESPACE)
    lines = texts.runs(IN_LINE)
    n_rows = len(words.counts)

    trigrams, trigram_starts, _ = ngrams(
        words.hashes + scatter(words.rows), words.bounds, 3
    )
    is_repeat_word = np.zeros(len(words.hashes), bool)
    is_repeat_word[trigram_starts[is_repeated(trigrams), None] + np.arange(3)] = True

    has_word = np.searchsorted(
        words.starts, lines.starts + lines.lengths
    ) > np.searchsorted(words.starts, lines.starts)
    line_rows = lines.rows[has_word]
    first_occurrences = np.unique(
        lines.hashes[has_word] + scatter(line_rows), return_index=True
    )[1]
    return {
        "n_words": words.counts,
        "word_chars": texts.count(WORD_CHARACTER),
        "n_symbols": texts.count(SYMBOL),
        "n_dup_lines": np.bincount(
            np.delete(line_rows, first_occurrences), minlength=n_rows
        ),
        "n_repeat_words": np.bincount(words.rows[is_repeat_word], minlength=n_rows),
        "n_lines": np.bincount(line_rows, minlength=n_rows),
        "n_capitals": texts.count(CAPITAL),
    }


def _ratios(family: str) -> Column:
    return array(
        *(col(num) / greatest(denom, lit(1)) for num, denom in FAMILIES[family])
    ).alias(family)


def _step(family: str) -> Column:
    return floor(col("anomaly")[family] * SCORE_STEPS)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter that combines fixed base rules with one isolation forest per feature family.

    A document fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` percent
    of its words are repeated. The forests filter the remaining documents. Each of their ``n_trees`` trees is trained on
    ``rows_per_tree`` of those documents, sampled by hash from the whole corpus. The subsamples are deliberately small
    to reduce masking, where clustered anomalies hide each other.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    n_trees: int = 100
    rows_per_tree: int = 256
    seed: int = 0

    def judge(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "quality"
    ) -> DataFrame:
        """Return each row's :func:`compute_rule_statistics`, ``base_failed``, ``anomaly`` score struct and ``kept``.

        A row is kept if it passes the base rules and every score is below its threshold. The thresholds minimise
        misclassifications over all rows that pass the base rules and have a 0/1 label in ``label_col`` (1 is good).
        Ties go to the median threshold and, between families, to the first family. With no such labelled rows the
        thresholds default to 0.6. Null and blank texts fail the base rules.
        """
        too_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        stats = materialise_as_parquet(compute_rule_statistics(docs), "rule-statistics")
        stats = stats.withColumn(
            "base_failed", (col("n_words") < self.min_words) | too_repetitive
        )
        passed = stats.filter(~col("base_failed"))
        anomaly = struct(
            *(
                _anomaly_score(forest, family)
                for family, forest in self._grow(passed).items()
            )
        )
        with scratch_tables(docs.sparkSession, "rule-calibration") as materialise:
            labelled = passed.join(deduplicate_labels(labels, label_col), "doc_id")
            thresholds = _calibrate_thresholds(
                materialise(labelled.select("label", anomaly.alias("anomaly")))
            )
        return stats.withColumn("anomaly", anomaly).withColumn(
            "kept", ~col("base_failed") & _is_below_thresholds(thresholds)
        )

    def _grow(self, stats: DataFrame) -> dict[str, IsolationForest]:
        sample_hash = xxhash64(lit(self.seed), "doc_id", *STATISTICS)
        sampled = sample_by_hash(stats, sample_hash, self.n_trees * self.rows_per_tree)
        features = (
            sampled.select("draw", *map(_ratios, FAMILIES)).toArrow().sort_by("draw")
        )
        matrices = {
            family: to_matrix(features[family]) if len(features) else np.zeros((0, 1))
            for family in FAMILIES
        }
        params = self.n_trees, self.rows_per_tree, self.seed
        return {
            family: IsolationForest.grow(matrix, *params)
            for family, matrix in matrices.items()
        }


def _anomaly_score(forest: IsolationForest, family: str) -> Column:
    @arrow_udf("double")
    def score_batch(ratios: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(to_matrix(ratios)))

    return score_batch(_ratios(family)).alias(family)


def _is_below_thresholds(thresholds: Mapping[str, int]) -> Column:
    return reduce(
        and_,
        (_step(family) < threshold for family, threshold in thresholds.items()),
        lit(True),
    )


def _calibrate_thresholds(labelled: DataFrame) -> dict[str, int]:
    """Return the lowest rejected score bucket for each family.

    Spark aggregates all labelled rows, and only the histograms are collected to the driver. Calibration is greedy: the
    family with the fewest errors is fixed first, and the others are calibrated on the rows that pass its threshold.
    """
    if not labelled.count():
        return dict.fromkeys(FAMILIES, round(UNCALIBRATED_THRESHOLD * SCORE_STEPS))
    thresholds = {}
    while remaining := [family for family in FAMILIES if family not in thresholds]:
        buckets = labelled.filter(_is_below_thresholds(thresholds)).select(
            "label", posexplode(array(*map(_step, remaining)))
        )
        histograms = np.zeros((2, len(remaining), SCORE_STEPS + 2))
        for label, family_idx, bucket, count in (
            buckets.groupBy(*buckets.columns).count().collect()
        ):
            histograms[label, family_idx, bucket + 1] = count
        bad_kept, good_kept = histograms.cumsum(axis=2)
        errors = bad_kept + good_kept[:, -1:] - good_kept
        best_idx = errors.min(axis=1).argmin()
        tied_thresholds = np.flatnonzero(errors[best_idx] == errors.min())
        thresholds[remaining[best_idx]] = int(
            tied_thresholds[len(tied_thresholds) // 2]
        )
    return thresholds
