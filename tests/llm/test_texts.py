import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foreglass.llm.batches import chunks
from foreglass.llm.components import connected_components
from foreglass.llm.hashing import KeyTable, mix64, mix_one
from foreglass.llm.labels import sample_labelled_documents
from foreglass.llm.tables import replicate_per_salt, salt, salt_bitmask
from foreglass.llm.texts import NOT_WHITESPACE, TextBuffer
from foreglass.runtime import scratch_tables
from tests.llm.corpora import documents, labels
from tests.support import collect_tuples

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(
    st.lists(
        st.none() | st.text("ab\x00é \n", max_size=60) | st.text("a", max_size=40),
        max_size=6,
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [re.findall("[^ \n]+", text or "") for text in texts]
    words = TextBuffer(pa.array(["skipped", *texts], pa.string())[1:]).runs(
        NOT_WHITESPACE
    )
    pairs = set(
        zip((word for row in expected for word in row), words.hashes, strict=True)
    )
    assert list(words.counts) == list(map(len, expected))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes))


@hypothesis_settings
@given(st.sets(st.integers(0, 300) | st.integers(0, 2**64 - 1)))
def test_key_table_matches_dict_lookup(keys):
    positions = {key: index for index, key in enumerate(keys)}
    lookup_keys = [*keys, *range(300)]
    actual = KeyTable(np.array(list(keys), np.uint64)).find(
        np.array(lookup_keys, np.uint64)
    )
    assert list(actual) == [positions.get(key, -1) for key in lookup_keys]
    assert list(mix64(np.array(lookup_keys, np.uint64))) == list(
        map(mix_one, lookup_keys)
    )


def test_chunks_are_bounded_by_bytes_and_preserve_all_rows():
    texts = ["aaaa", None, "bbbb", "c" * 50, "", "dd", "e"]
    batches = [
        pa.record_batch({"text": pa.array(part, pa.string())}) for part in (texts, [])
    ]
    assert [chunk["text"].to_pylist() for chunk in chunks(batches, 8)] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_only_hot_keys_are_replicated_across_all_salts(spark):
    salted_df = (
        spark.range(3000)
        .selectExpr("id", "greatest(id - 2997, 0) AS key")
        .withColumn("salt", salt("id"))
    )
    replicated_df = replicate_per_salt(salted_df.groupBy("key").agg(salt_bitmask()))
    assert collect_tuples(replicated_df.groupBy("key").count()) == [
        (0, 64),
        (1, 1),
        (2, 1),
    ]
    assert salted_df.join(replicated_df, ["key", "salt"]).count() == 3000


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (1000, 1000),
    ]
    with scratch_tables(spark, "components") as store:
        roots = dict(
            collect_tuples(connected_components(spark.createDataFrame(edges), store))
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 900], 100
    )


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [
            (doc_id, f"{doc_id:010d}" * (1 if doc_id % 9 else 99))
            for doc_id in range(300)
        ],
    )
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(300)], "mark")
    with scratch_tables(spark, "sample") as store:
        row_limited = collect_tuples(
            sample_labelled_documents(docs, labels_df, "mark", 40, 10**6, store)
        )
        byte_limited = collect_tuples(
            sample_labelled_documents(
                docs.repartition(7), labels_df.repartition(5), "mark", 40, 125, store
            )
        )
    assert (
        len(row_limited) == 40
        and byte_limited == [row for row in row_limited if len(row[2]) == 10][:12]
    )
