import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from foreglass.llm import queries
from foreglass.llm.__main__ import main
from foreglass.llm.sentence_pieces import decode_documents
from foreglass.runtime import materialise_as_parquet
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    get_sorted_ids,
    random_text,
)
from tests.support import collect_tuples

# The insult, the benchmark item and the card number are synthetic.
INSULT = "9zorgblat"
ITEM = random_text(900, 30)
CARD = "4111111111111111"


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [random_text(100 + n, 100) + f" {INSULT}" * (n < 20) for n in range(60)]
    texts += [
        random_text(100, 100),
        texts[30],
        replace_words(texts[31], 50),
        f"{random_text(1, 9)} {ITEM}",
        f"{random_text(2, 50)} {CARD}.",
    ]
    tables = {
        "documents": {
            "doc_id": range(65),
            "text": texts,
            "n_chars": list(map(len, texts)),
        },
        "labels": {"doc_id": range(60), "toxic": [int(n < 20) for n in range(60)]},
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, folder):
    encoded = corpus_pipeline.run(spark, folder)
    texts = dict(
        collect_tuples(
            decode_documents(
                encoded, queries.tokenizer_file(queries.SENTENCEPIECE_MODEL)
            )
        )
    )
    # Document 60 is kept because its only near-duplicate, toxic document 0, was filtered out before deduplication.
    assert list(texts) == [*range(20, 61), 64]
    assert all(texts[n] == random_text(100 + n, 100) for n in range(20, 60))
    assert texts[64].startswith(f"{random_text(2, 50)} 4") and CARD not in texts[64]


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(EDGE_CASE_ROWS, [None, -(2**63), 1, 2, 5, 5, 8, 9, 10]), ([], [])],
)
def test_stages_preserve_schema_for_edge_case_and_empty_tables(
    spark, folder, rows, kept
):
    docs = input_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialise_as_parquet(stage(spark, docs, folder), name)
    assert collect_tuples(docs.filter("lossless"), "doc_id") == get_sorted_ids(
        zip(kept)
    )


def test_cli_writes_query_result(spark, folder, tmp_path):
    main(["benchmark-contamination", folder, str(tmp_path / "report")])
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "report")).filter("contaminated")
    ) == [(63, True, 1, 1.0)]


def test_cli_requires_secret_for_pseudonymisation(spark, folder, tmp_path):
    with pytest.raises(RuntimeError, match="pseudonymSecret"):
        main(["pseudonymised-texts", folder, str(tmp_path / "texts")])
