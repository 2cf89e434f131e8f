"""All chat turns here are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from foreglass.llm import prefix_trie, queries, sql
from foreglass.llm.node_table import NodeTable
from foreglass.llm.perfect_hash import PerfectHash
from foreglass.llm.prefix_trie import PrefixTrie
from foreglass.sources.files import create_small_dataframe
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, sort_rows
from tests.support import assert_same_rows, run_sql, collect_tuples


def make_turns_df(spark, rows):
    turns_df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3, "text")
    extra_columns = (
        *CONFLICTING_COLUMN_NAMES,
        "depth",
        "content",
        "parent",
        "piece",
        "n_chars",
        "is_tied",
        "high",
    )
    return turns_df.selectExpr("*", *[f"'extra' AS `{name}`" for name in extra_columns])


def brute_force_prefix_report(rows, turnless=()):
    conversations = defaultdict(tuple, dict.fromkeys(turnless, ()))
    ids_by_prefix = defaultdict(list)
    for conv_id, _, role, text in sort_rows(
        (*turn_key, role or "", text or "") for *turn_key, role, text in rows
    ):
        conversations[conv_id] += ((role, text),)
    for conv_id in sorted(
        conversations, key=lambda conv_id: (conv_id is None, conv_id)
    ):
        for depth in range(len(conversations[conv_id]) + 1):
            ids_by_prefix[conversations[conv_id][:depth]].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    report = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if conversations[conv_id] == prefix and conv_id is not None
        )
        report.append(
            (
                conv_ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                len(conv_ids),
                child_counts[prefix],
                sum(not child_counts[node] for node in subtree),
                sum(
                    (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                    for node in subtree
                    if node
                ),
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sort_rows(report)


@pytest.fixture(scope="module")
def branching_rows():
    """Generate conversations: a third are identical, a few are long and diverge late, the rest branch at every turn."""
    rng = random.Random(1)
    conversations = [["hello", "bye"]] * 60 + [
        [*map(str, range(length)), "over"] for length in (40, 40, 33, 21)
    ]
    conversations += [
        rng.choices(["hello", "yes", "né🙂"], [6, 2, 1], k=rng.randint(1, 7))
        for _ in range(120)
    ]
    conv_ids = rng.sample(range(-5000, 20_000), len(conversations))
    return [
        (conv_id, 3 * position - 4, ("user", "bot")[position % 2], text)
        for conv_id, texts in zip(conv_ids, conversations)
        for position, text in enumerate(texts)
    ]


def test_single_partition_matches_brute_force(spark, branching_rows):
    trie = PrefixTrie.build(make_turns_df(spark, branching_rows))
    assert collect_tuples(queries.prefix_report(trie)) == brute_force_prefix_report(
        branching_rows
    )
    depths = collect_tuples(
        trie.ends.join(trie.nodes.drop("conv_id"), "node"), "conv_id", "depth"
    )
    assert depths == sorted(Counter(row[0] for row in branching_rows).items())


def test_small_partitions_stay_bounded_and_match_brute_force(
    spark, branching_rows, at_scale, monkeypatch
):
    max_partition_sizes = []
    assign_partitions = prefix_trie._in_pieces

    def partition_and_record_size(*args):
        partitioned_df = assign_partitions(*args)
        max_partition_sizes.append(
            partitioned_df.groupBy("piece").count().agg({"count": "max"}).first()[0]
        )
        return partitioned_df

    monkeypatch.setattr(prefix_trie, "_in_pieces", partition_and_record_size)
    trie = PrefixTrie.build(
        make_turns_df(spark, branching_rows), piece_width=3, piece_depth=4
    )
    assert collect_tuples(queries.prefix_report(trie)) == brute_force_prefix_report(
        branching_rows
    )
    assert max_partition_sizes[0] < 3 * 4


def test_edge_case_rows(spark):
    long_text = "語" * 300_000
    rows = [
        *[
            (1, 0, "user", long_text + "a"),
            (2, 0, "user", long_text + "a"),
            (3, 0, "user", long_text + "b"),
        ],
        *[(4, 5, None, None), (5, None, "", ""), (5, -9, "bot", None)],
        *[
            (6, 1, "user", "b"),
            (6, 1, "user", "a"),
            (6, 1, "bot", "z"),
            (7, 1, "bot", "z"),
            (7, 2, "user", "a"),
        ],
        *[
            (8, None, "user", "y"),
            (8, None, "user", "x"),
            (9, 0, "user", "x"),
            (9, 0, "user", "x"),
        ],
        *[
            (10, 0, "ab", "c"),
            (11, 0, "a", "bc"),
            (12, 0, "a:b", "c"),
            (13, 0, "a", "b:c"),
        ],
        *[
            (None, 0, "user", "x"),
            (None, 1, "bot", "alone"),
            (2**63 - 1, 0, "ab", "c"),
            (-(2**63), 0, "ab", "c"),
        ],
    ]
    conversations_df = create_small_dataframe(
        spark, [(20,), (20,), (100,), (1,)], "conv_id int"
    )
    report = queries.prefix_report(
        PrefixTrie.build(make_turns_df(spark, rows), conversations_df)
    )
    assert collect_tuples(report) == brute_force_prefix_report(rows, turnless=[20, 100])


def test_empty_table(spark):
    report = queries.prefix_report(PrefixTrie.build(make_turns_df(spark, [])))
    assert (
        report.dtypes[-2:] == [("saved_tokens", "bigint"), ("ends_sha256", "string")]
        and not report.count()
    )


def test_query_agrees_with_sql(spark, tables):
    assert_same_rows(
        queries.shared_prefixes(spark, tables), run_sql(tables, sql.SHARED_PREFIXES)
    )


@pytest.mark.parametrize("n_keys", [0, 1, 64, 50_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(n_keys):
    keys = np.column_stack(
        np.divmod(np.arange(n_keys + 1000, dtype=np.uint64), np.uint64(7))
    )
    slots = PerfectHash(keys[:n_keys]).find(keys)
    assert sorted(slots[:n_keys]) == list(range(n_keys)) and set(slots[n_keys:]) == {-1}


def test_detects_hash_collisions():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash(np.ones((2, 2), np.uint64))
    digest = {"high": 1, "low": 1}
    other_digest = {"high": 1, "low": 2}
    shared_columns = {
        "node": [digest] * 2,
        "piece": [digest] * 2,
        "depth": [1, 1],
        "n_chars": [3, 3],
    }
    with pytest.raises(RuntimeError, match="same digest"):
        NodeTable(
            pa.table(
                {**shared_columns, "parent": [digest, other_digest], "conv_id": [1, 2]}
            )
        )
