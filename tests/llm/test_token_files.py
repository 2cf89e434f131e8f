import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foreglass.llm import queries
from foreglass.llm.elias_fano import EliasFano
from foreglass.llm.token_encoder import TokenEncoder
from foreglass.llm.token_files import TokenFiles
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, random_text
from tests.support import read, collect_tuples

CHARACTERS = " \n\t\r\x00\x1c\x85\xa0\u2003\u3000a1éжλ語.'_\N{GRINNING FACE}"
FRAGMENTS = [*CHARACTERS, "  ", "'s", "'ll", "word", "<|endoftext|>"]
TEXT_COLUMNS = st.lists(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1),
    min_size=1,
    max_size=3,
)


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_file(queries.BYTE_PAIR_MODEL)


@pytest.fixture(
    scope="module",
    params=[("byte_bpe_50k", False), ("byte_bpe_50k", True), ("word_bpe_49k", False)],
)
def encoder_and_library(request):
    name, encode_special_tokens = request.param
    tokenizer_json = Path(queries.tokenizer_file(f"{name}.json")).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = encode_special_tokens
    return TokenEncoder(tokenizer_json, encode_special_tokens), tokenizer


@pytest.mark.parametrize(
    ("count", "largest_gap"),
    [(1, 1), (1, 9), (256, 2), (257, 1), (3000, 2000), (40, 2**55)],
)
def test_elias_fano_decodes_arbitrary_ranges(count, largest_gap):
    rng = np.random.default_rng(count)
    values = rng.integers(0, largest_gap, count).cumsum()
    encoded = EliasFano.encode(values)
    for first, last in [
        (0, count - 1),
        *zip(range(count), range(count)),
        *np.sort(rng.integers(0, count, (50, 2))),
    ]:
        assert list(encoded.values(first, last + 1)) == list(values[first : last + 1])
    with pytest.raises(IndexError):
        encoded.values(0, count + 1)


def test_elias_fano_has_near_optimal_size_and_rejects_invalid_input():
    encoded = EliasFano.encode(
        np.random.default_rng(0).integers(0, 2048, 10_000).cumsum()
    )
    assert (
        8 * len(encoded.low + encoded.high + encoded.samples) / 10_000
        < 2 + np.log2(1024) + 0.2
    )
    for values in ([], [-1], [2, 1]):
        with pytest.raises(ValueError):
            EliasFano.encode(values)


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(TEXT_COLUMNS)
def test_word_deduplication_preserves_token_ids(encoder_and_library, columns):
    encoder, tokenizer = encoder_and_library
    encoded = encoder.encode(list(map(pa.array, columns)), np.dtype("<u2"))
    for texts, (ids, offsets) in zip(columns, encoded, strict=True):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_in_order_across_parts_and_blocks(
    spark, tmp_path, model_file, end_id
):
    rows = [*EDGE_CASE_ROWS, *((1000 - n, random_text(n, n % 30)) for n in range(700))]
    tokenizer = Tokenizer.from_file(model_file)
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        documents(spark, rows), model_file, end_id, part_bytes=200_000, block_bytes=5000
    )
    offsets, doc_ids, token_counts, ids = zip(
        *collect_tuples(files.read(), "start", "doc_id", "n_tokens", "ids")
    )

    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, end_id]) for doc_id, text in rows
    ]
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(
        expected
    ) and token_counts == tuple(map(len, ids))
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None] and offsets == (
        0,
        *accumulate(token_counts[:-1]),
    )
    assert (
        set(collect_tuples(files.blocks(), "id_bytes")) == {(4 if end_id else 2,)}
        and files.blocks().count() > 10
    )
    for lookup_id in (5, 640, 11):
        assert collect_tuples(files.lookup(lookup_id)) == [
            row
            for row in zip(doc_ids, offsets, token_counts, ids)
            if row[0] == lookup_id
        ]


def test_empty_table(spark, tmp_path, model_file):
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, []), model_file, 0)
    assert files.read().collect() == []


def test_query_matches_reference_tokenizer(spark, tables, model_file):
    docs = read(tables, "documents").sort_by("doc_id")
    encodings = Tokenizer.from_file(model_file).encode_batch(
        docs["text"].to_pylist(), add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        docs["doc_id"].to_pylist(), offsets, map(len, ids), map(zlib.crc32, ids)
    )
    assert collect_tuples(queries.token_offsets(spark, tables)) == list(expected)
