import os.path
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from foreglass.llm import queries, sql, suffix_dedup
from foreglass.llm.suffix_arrays import longest_previous_factors
from foreglass.llm.suffix_dedup import remove_repeated_spans
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, random_text
from tests.support import assert_same_rows, run_sql, collect_tuples


def brute_force_dedup(rows, length):
    texts = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_occurrence = {}
    for _, position, text in sorted(texts, key=lambda row: -row[1]):
        first_occurrence |= dict.fromkeys(
            (text[i : i + length] for i in range(len(text) - length + 1)), position
        )
    for doc_id, position, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first_occurrence[text[i : i + length]] < position:
                duplicate_mask[i : i + length] = b"\x01" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            run.span() for run in re.finditer(b"\x01+", duplicate_mask)
        ], deduplicated


def assert_matches_brute_force(spark, rows, length=50, **partition_options):
    result = remove_repeated_spans(documents(spark, rows), length, **partition_options)
    assert collect_tuples(result, "doc_id", "n_bytes", "spans", "kept") == sort_rows(
        brute_force_dedup(rows, length)
    )


def test_longest_previous_factors_match_brute_force():
    rng = np.random.default_rng(0)
    suffixes = rng.choice([0, 200], (300, 10)).astype(np.uint8)
    positions = rng.integers(0, 40, 300)
    expected = [
        max(
            (
                len(os.path.commonprefix([bytes(suffix), bytes(other)]))
                for other in suffixes[positions < position]
            ),
            default=0,
        )
        for suffix, position in zip(suffixes, positions)
    ]
    assert list(longest_previous_factors(suffixes, positions)) == expected
    assert list(longest_previous_factors(suffixes, positions, 8)) == [
        length * (length >= 8) for length in expected
    ]


def test_removes_50_byte_span_from_later_document_but_keeps_49_byte_span(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (7, f"<{passage}>"),
        (3, f"({passage}){passage}"),
        (9, passage[:49]),
        (10, passage[49:] + passage[1:]),
    ]
    assert collect_tuples(
        remove_repeated_spans(documents(spark, rows)), "doc_id", "spans", "text"
    ) == [
        (3, [], rows[1][1]),
        (7, [(1, 51)], "<>"),
        (9, [], rows[2][1]),
        (10, [], rows[3][1]),
    ]


@pytest.mark.parametrize(
    ("length", "hot_count"), [(50, 4096), (50, 3), (12, 5), (131, 5)]
)
def test_random_fragments_match_brute_force_with_and_without_hot_anchors(
    spark, length, hot_count
):
    rng = random.Random(length)
    source = random_text(0, 400) + "ab" * 200 + "\x00" * 300 + "語" * 90

    def sample_fragment():
        start = rng.randrange(len(source))
        return source[
            start : start + rng.choice([length - 1, length, 3 * length])
        ] + random_text(rng.random(), 1)

    rows = [
        (
            rng.randrange(400),
            "".join(sample_fragment() for _ in range(rng.randrange(6))),
        )
        for _ in range(300)
    ]
    assert_matches_brute_force(
        spark, rows, length, bucket_bytes=9000, hot_count=hot_count
    )


def test_edge_case_rows(spark, either_scale):
    long_text = dict(EDGE_CASE_ROWS)[8]
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_ROWS,
            (11, long_text[5:-5]),
            (None, long_text[:70]),
            (12, "x" * 9000),
            (13, "one"),
        ],
    )


def test_heavily_duplicated_rows_are_balanced_across_buckets_and_each_gets_a_result(
    spark,
):
    passage = random_text(1, 12)
    rows = [
        (1, passage),
        *[(2, f"see {passage}")] * 5000,
        *[(None, "")] * 1000,
        (3, passage),
        (3, passage),
    ]
    docs = documents(spark, rows).select("doc_id", "text")
    bucketed_df = suffix_dedup._assign_buckets(
        docs, suffix_dedup._find_exact_duplicates(docs, 50)[0], 8
    )
    sizes = [
        size
        for (size,) in collect_tuples(bucketed_df.groupBy("bucket").count(), "count")
    ]
    assert sum(sizes) == 6001 and max(sizes) < 900
    assert_matches_brute_force(spark, rows)


def test_line_shared_by_all_documents_does_not_skew_shards():
    def split_by_key(table, key):
        return [
            table.filter(pc.field(key) == value)
            for value in sorted(table[key].unique().to_pylist())
        ]

    def get_max_shard_bytes(n_buckets):
        ids = np.arange(100 * n_buckets)
        stages = suffix_dedup._DedupStages(50, n_buckets, hot_count=4096)
        texts = [f"{random_text(doc_id, 60)}\n{'=' * 400}\n" for doc_id in ids.tolist()]
        buckets = split_by_key(
            pa.table({"doc_id": ids, "text": texts, "bucket": ids % n_buckets}),
            "bucket",
        )
        anchor_counts = split_by_key(
            pa.concat_tables(map(stages.count_anchors, buckets)), "receiver"
        )
        shared_anchors = split_by_key(
            pa.concat_tables(map(stages.find_shared, anchor_counts)), "receiver"
        )
        segments = pa.concat_tables(map(stages.send_segments, buckets, shared_anchors))
        return np.bincount(
            segments["receiver"], pc.binary_length(segments["records"])
        ).max()

    assert get_max_shard_bytes(80) < 1.25 * get_max_shard_bytes(20)


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


def test_query_matches_sql(spark, data_root):
    folder = str(data_root / "sf0.001")
    assert_same_rows(
        queries.repeated_spans(spark, folder), run_sql(folder, sql.REPEATED_SPANS)
    )
