import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from foreglass.llm import queries
from foreglass.llm.hashing import GOLDEN_GAMMA, mix_one
from foreglass.llm.sentence_pieces import (
    SPACE_MARK,
    SentencePieceModel,
    decode_documents,
    encode_documents,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, random_text
from tests.support import collect_pandas, read, collect_tuples

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
FRAGMENTS = st.sampled_from(
    [
        " ",
        " " * 30,
        "\n",
        "the",
        "tion",
        "in" * 30,
        "é",
        "語",
        "\N{GRINNING FACE}",
        "<s>",
        "1",
    ]
)
CHARACTERS = st.characters(codec="utf-8", exclude_characters=SPACE_MARK)
TEXTS = st.lists(st.lists(FRAGMENTS | st.text(CHARACTERS)).map("".join))


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_file(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return SentencePieceModel(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def encode(model, texts, dropout, key=7):
    return model.encode(
        pa.array(texts, pa.string()), np.full(len(texts), key), dropout
    ).to_pylist()


def reference_bpe_dropout(library, text, dropout, key=7):
    """Encode with naive BPE-dropout, rescanning the whole text for the best pair before each merge."""
    symbols = list(enumerate(f" {text}".replace(" ", SPACE_MARK))) if text else []
    skipped = set()
    while True:
        pairs = (
            (i, offset, library[left + symbols[i + 1][1]])
            for i, (offset, left) in enumerate(symbols[:-1])
        )
        candidates = [
            (-library.get_score(piece_id), i, offset, piece_id)
            for i, offset, piece_id in pairs
            if piece_id > 258
        ]
        if not (
            candidates := [entry for entry in candidates if entry[2:] not in skipped]
        ):
            break
        _, i, offset, piece_id = min(candidates)
        if (
            mix_one(mix_one(key + offset * GOLDEN_GAMMA) + piece_id * GOLDEN_GAMMA)
            / 2**64
            < dropout
        ):
            skipped.add((offset, piece_id))
        else:
            symbols[i : i + 2] = [(offset, library.id_to_piece(piece_id))]
    ids_per_symbol = (
        [library[symbol]] if library[symbol] else [3 + byte for byte in symbol.encode()]
        for _, symbol in symbols
    )
    return [token_id for ids in ids_per_symbol for token_id in ids]


@hypothesis_settings
@given(TEXTS)
def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    assert encode(model, texts, 0.0) == [library.encode(text) for text in texts]


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_reference_and_decodes_with_sentencepiece(
    model, library, dropout
):
    texts = [
        random_text(1, 40),
        "",
        " " * 70 + "internationalisation" * 9 + " \N{SNOWMAN WITHOUT SNOW}\n",
        "trailing ",
        " a",
    ]
    ids = encode(model, texts, dropout)
    assert (
        ids
        == [reference_bpe_dropout(library, text, dropout) for text in texts]
        != encode(model, texts, 0.0)
    )
    assert [library.decode(token_ids) for token_ids in ids] == texts


def test_fraction_of_skipped_merges_matches_dropout_rate(model):
    (ids,) = encode(model, [" ".join("a" * 20_000)], 0.1)
    assert len(ids) / 20_000 - 1 == pytest.approx(0.1, abs=0.01)


@hypothesis_settings
@given(st.lists(st.binary() | st.text(f" a{SPACE_MARK}").map(str.encode)))
def test_arbitrary_bytes_round_trip(model, texts):
    ids = model.encode(pa.array(texts, pa.binary()), np.arange(len(texts)), 0.3)
    assert model.decode(ids).to_pylist() == texts


def test_edge_case_rows_round_trip_and_dropout_depends_only_on_seed_and_doc_id(
    spark, model_file
):
    docs = documents(spark, EDGE_CASE_ROWS)
    encoded = encode_documents(docs, model_file)
    rows = collect_tuples(encoded)
    assert all(lossless and n_tokens == len(ids) for _, ids, n_tokens, lossless in rows)
    assert collect_tuples(decode_documents(encoded, model_file)) == sort_rows(
        (i, text or "") for i, text in EDGE_CASE_ROWS
    )
    assert collect_tuples(encode_documents(docs.coalesce(1), model_file)) == rows

    original_tokens, duplicate_row_tokens, other_doc_tokens = (
        ids for doc_id, ids, *_ in rows if doc_id in (1, 2**62)
    )
    reseeded_tokens = encode_documents(
        docs.where("doc_id = 1"), model_file, seed=1
    ).first()["ids"]
    assert (
        original_tokens == duplicate_row_tokens
        and original_tokens != other_doc_tokens
        and original_tokens != reseeded_tokens
    )


def test_empty_table_and_null_ids(spark, model_file):
    assert encode_documents(documents(spark, []), model_file).collect() == []
    encoded = spark.createDataFrame(
        [(1, None), (2, [1, None, 264, 2])], "doc_id int, ids array<int>"
    )
    assert collect_tuples(decode_documents(encoded, model_file)) == [(1, ""), (2, "a")]


def test_query_is_lossless_and_dropout_slightly_increases_token_count(
    spark, tables, model, library
):
    result = collect_pandas(queries.sentence_piece_ids(spark, tables), "doc_id")
    texts = read(tables, "documents").sort_by("doc_id")["text"].to_pylist()
    baseline_ids = library.encode(texts)
    assert [library.decode(ids.tolist()) for ids in result["ids"]] == texts and encode(
        model, texts, 0.0
    ) == baseline_ids
    assert 1.02 < result["n_tokens"].sum() / sum(map(len, baseline_ids)) < 1.3
