"""Queries that run each corpus operator with its production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    octet_length,
    sha2,
    size,
)

from foreglass.functions.columns import constant_array
from foreglass.llm.clustering import HeapKMeans
from foreglass.llm.decontamination import Decontaminator
from foreglass.llm.embedding_dedup import EmbeddingDedup
from foreglass.llm.jaccard_join import JaccardJoin
from foreglass.llm.license_scan import distinct_labels, scan_licenses
from foreglass.llm.prefix_trie import PrefixTrie
from foreglass.llm.pseudonyms import pseudonymised
from foreglass.llm.quality_classifier import QualityClassifier
from foreglass.llm.quality_rules import FAMILIES, QualityRules
from foreglass.llm.sentence_pieces import encode_documents
from foreglass.llm.suffix_dedup import remove_repeated_spans
from foreglass.llm.token_files import TokenFiles
from foreglass.llm.toxicity import ToxicityClassifier
from foreglass.runtime import new_scratch_dir
from foreglass.sources.files import read_table

log = logging.getLogger(__name__)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"
PSEUDONYM_KEY_SETTING = "spark.foreglass.pseudonymSecret"
DEMO_KEY = "a public key, for trials only"


def tokenizer_file(name: str) -> str:
    """Return the path of a model file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation secret, falling back to the public demo key with a warning."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)
    if key == DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return key


def require_secret(spark: SparkSession) -> SparkSession:
    """Return the session, or raise if it has no pseudonymisation secret.

    Any job that writes pseudonymised data for others to read must call this first.
    """
    if spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY) == DEMO_KEY:
        raise RuntimeError(
            f"Set {PSEUDONYM_KEY_SETTING}, or anyone could undo the pseudonyms"
        )
    return spark


def _fold_index(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_held_out_for_quality() -> Column:
    return _fold_index(3).eqNullSafe(1)


def _is_held_out_for_toxicity() -> Column:
    return _fold_index(5).eqNullSafe(0)


def _to_predictions(scores: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A third of the ids are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out_for_quality())
    )
    return _to_predictions(model.score(docs), _is_held_out_for_quality())


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard similarity >= 0.8)."""
    return (
        JaccardJoin()
        .classes(read_table(spark, data_dir, "documents"))
        .select("doc_id", "class_id", "n_links")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train the toxicity classifier on four fifths of the labels in ``data_dir``."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out_for_toxicity()
    )
    return ToxicityClassifier.fit(
        read_table(spark, data_dir, "documents"), train_labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. A fifth of the ids are held out for evaluation."""
    scores = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _to_predictions(scores, _is_held_out_for_toxicity())


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50+ byte spans of earlier ones, and checksum the remaining text."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymised, along with the number and kinds of values replaced."""
    result = pseudonymised(col("text"), pseudonym_key(spark)).alias("result")
    replaced = read_table(spark, data_dir, "documents").select("doc_id", result)
    kinds = array_join(array_sort(array_distinct("result.kinds")), ",")
    return replaced.select(
        "doc_id",
        "result.text",
        size("result.kinds").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids with 10% BPE-dropout, and whether they round-trip to its text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file(SENTENCEPIECE_MODEL)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses found in each document, with the count and position range of the three base phrases."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_findings = F.filter("findings", lambda finding: finding["firm"])
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["start"]).cast("long").alias("first_word"),
        array_max(base_findings["start"]).cast("long").alias("last_word"),
        array_join(distinct_labels(base_findings), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and how close the best match is."""
    return Decontaminator().report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files to shared scratch storage and read back each document's offset and checksum."""
    files = TokenFiles(spark, new_scratch_dir(spark, "token-files"))
    files.write(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(BYTE_PAIR_MODEL),
        end_id=0,
    )
    return files.read(packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and calibrated isolation forests."""
    evaluated = QualityRules().judge(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    score_cols = [
        col("anomaly")[family].alias(f"{family}_anomaly") for family in FAMILIES
    ]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", *score_cols)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's k-means cluster (k=16, three iterations), with the inertia and a centroid checksum."""
    clustering = HeapKMeans().fit(read_table(spark, data_dir, "embeddings"))
    checksums = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    checksum = constant_array(checksums, "string")[col("cluster")].alias(
        "centroid_sha256"
    )
    return clustering.with_inertia().select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", checksum
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count at cosine similarity >= 0.9, near-duplicate component and ``kept`` flag."""
    return EmbeddingDedup().components(read_table(spark, data_dir, "embeddings"))


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, how many conversations share it, and how much text sharing saves."""
    return prefix_report(PrefixTrie.build(read_table(spark, data_dir, "conversations")))


def prefix_report(trie: PrefixTrie) -> DataFrame:
    """Return one row per trie node, keyed by its minimum ``conv_id`` and depth. Each code point counts as a token."""
    count_exprs = "n_convs", "n_children", "n_leaves", "saved_chars AS saved_tokens"
    return trie.with_end_checksums().selectExpr(
        "conv_id", "depth", "parent_conv_id", *count_exprs, "ends_sha256"
    )
