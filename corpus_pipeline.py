"""Turn raw documents into training tokens: drop toxic, duplicate and contaminated texts, pseudonymise PII, tokenise.

Each stage takes a Spark session, the previous stage's output and the directory of Parquet tables. Its result is
written to Parquet and read back, so the next stage starts from files that survive executor loss.

Every stage processes texts without truncation and returns an empty DataFrame for empty input. All but the last pass
extra columns through unchanged, regardless of their names.

    spark-submit --conf spark.checkpoint.dir=SHARED --conf spark.foreglass.pseudonymSecret=KEY \\
        corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from foreglass.llm.decontamination import Decontaminator
from foreglass.llm.jaccard_join import JaccardJoin
from foreglass.llm.pseudonyms import pseudonymise
from foreglass.llm.queries import (
    SENTENCEPIECE_MODEL,
    pseudonym_key,
    require_secret,
    tokenizer_file,
    toxicity_model,
)
from foreglass.llm.sentence_pieces import encode_documents
from foreglass.runtime import scratch_scope, scratch_tables, materialise_as_parquet
from foreglass.session import build_session
from foreglass.sources.files import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``.

    Null and blank texts are kept, as are long texts with no toxic passage. Duplicate rows are kept or dropped together.
    """
    return toxicity_model(spark, sf_dir).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each group of exact and near duplicates.

    Null and blank texts form one group. Identical rows are reduced to one, and the lower text digest breaks ties on id.
    """
    return JaccardJoin().keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir`` anywhere in their text.

    Null and blank texts are kept, and duplicate rows are kept or dropped together. An empty benchmark drops nothing.
    """
    return Decontaminator().keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms in every row and recompute ``n_chars`` if present.

    Null texts stay null, and duplicate rows produce identical output.
    """
    pseudonymised_df = pseudonymise(docs, pseudonym_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymised_df
    return pseudonymised_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids with merge dropout, and verify the ids by decoding them.

    Null and empty texts yield no tokens, and duplicate rows get identical ids. Only ``doc_id`` is kept from the input.
    """
    return encode_documents(docs, tokenizer_file(SENTENCEPIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", hide_personal_data),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return token ids for the documents in ``sf_dir`` that pass all stages, and delete the intermediate tables."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with scratch_tables(spark, "corpus-pipeline") as materialise:
        for _, stage in upstream_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return materialise_as_parquet(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    session = require_secret(build_session("foreglass corpus"))
    with scratch_scope(session):
        run(session, options.tables).write.parquet(options.output)
