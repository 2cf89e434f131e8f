"""Document quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels apply to whole documents and do not identify the bad parts, so each document is modelled as a bag of passages.
Each passage is encoded, gated attention learns its weight, and the weighted mean of the encodings is scored. This lets
a single block of spam determine the score of a long document, where mean pooling would dilute it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foreglass.llm.batches import (
    binary_column,
    chunks,
    to_buffer_and_offsets,
    list_column,
    make_text_udf,
)
from foreglass.llm.hashing import (
    lengths_to_offsets,
    is_run_start,
    is_repeated,
    segment_ids,
    concat_ranges,
    scatter,
)
from foreglass.llm.labels import sample_labelled_documents, sigmoid
from foreglass.llm.texts import NOT_WHITESPACE, TextBuffer, ngrams
from foreglass.models.optimisers import Adam, flatten, get_shapes, unflatten
from foreglass.runtime import scratch_tables

# Classes for the byte histogram. All remaining bytes fall into one extra class.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    b" ",
    b"\n",
    b".,",
    b"!?",
    b"\"'():;-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, members in enumerate(BYTE_CLASSES) if byte in members),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)
WORD_LENGTHS = 12
WORD_BUCKETS = 64
N_FEATURES = len(BYTE_CLASSES) + 1 + WORD_LENGTHS + WORD_BUCKETS + 4

Weights = Mapping[str, np.ndarray]


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``N_FEATURES`` per passage, and the row offsets of each text.

    Each text is split evenly into passages of at most ``passage_words`` words; a text without words gives one zero row.
    Features are the square roots of these fractions: byte class, word length and hashed word frequencies, words that
    repeat their neighbour or another word in the passage, trigrams repeated in the document, and passage fill ratio.
    """
    texts = TextBuffer(texts)
    words = texts.runs(NOT_WHITESPACE)
    n_passages = np.maximum(-(-words.counts // passage_words), 1)
    bounds = lengths_to_offsets(n_passages)
    word_positions = np.arange(len(words.rows)) - words.bounds[words.rows]
    passage_ids = (
        bounds[words.rows]
        + word_positions * n_passages[words.rows] // words.counts[words.rows]
    )

    def compute_frequencies(
        group_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            group_ids * n_bins + bin_ids, minlength=bounds[-1] * n_bins
        ).reshape(-1, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    # Each word's span includes its trailing whitespace, up to the end of its text.
    span_lengths = (
        np.minimum(
            np.append(words.starts, texts.size)[1:], texts.bounds[words.rows + 1]
        )
        - words.starts
    )
    byte_classes = texts.translated(CLASS_OF_BYTE)[
        concat_ranges(words.starts, span_lengths)
    ]
    trigrams, trigram_starts, _ = ngrams(
        words.hashes + scatter(words.rows), words.bounds, 3
    )
    passage_word_hashes = words.hashes + scatter(passage_ids)
    features = [
        compute_frequencies(
            np.repeat(passage_ids, span_lengths), byte_classes, len(BYTE_CLASSES) + 1
        ),
        compute_frequencies(
            passage_ids, np.minimum(words.lengths, WORD_LENGTHS) - 1, WORD_LENGTHS
        ),
        compute_frequencies(
            passage_ids, (words.hashes % WORD_BUCKETS).view(np.int64), WORD_BUCKETS
        ),
        compute_frequencies(passage_ids, ~is_run_start(passage_word_hashes), 2)[:, 1],
        compute_frequencies(passage_ids, is_repeated(passage_word_hashes), 2)[:, 1],
        compute_frequencies(passage_ids[trigram_starts], is_repeated(trigrams), 2)[
            :, 1
        ],
        np.bincount(passage_ids, minlength=bounds[-1]) / passage_words,
    ]
    return np.sqrt(np.column_stack(features)).astype(np.float32), bounds


class BagForwardPass:
    """Forward pass over bags of passages, retaining the activations needed for backpropagation."""

    def __init__(self, weights: Weights, features: np.ndarray, bounds: np.ndarray):
        self.weights = weights
        self.features = features
        self.bags = segment_ids(np.diff(bounds))
        self.encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        attention_logits = (self.content * self.gate) @ weights["attention"]
        exp_logits = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bounds[:-1])[self.bags]
        )
        self.attention = (
            exp_logits / np.add.reduceat(exp_logits, bounds[:-1])[self.bags]
        )
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, bounds[:-1]
        )
        self.scores = sigmoid(self.pooled @ weights["head"] + weights["head_bias"])

    def gradient(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss over the bags."""
        weights = self.weights
        errors = (self.scores - labels) / len(labels)
        weighted_errors = errors[self.bags] * self.attention
        d_attention_logits = weighted_errors * (
            (self.encoded - self.pooled[self.bags]) @ weights["head"]
        )
        d_gated = np.outer(d_attention_logits, weights["attention"])
        d_content = d_gated * self.gate * (1 - self.content**2)
        d_gate = d_gated * self.content * self.gate * (1 - self.gate)
        d_encoded = (
            np.outer(weighted_errors, weights["head"])
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoder = d_encoded * (1 - self.encoded**2)
        return {
            "encoder": self.features.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": self.encoded.T @ d_content,
            "gate": self.encoded.T @ d_gate,
            "attention": d_attention_logits @ (self.content * self.gate),
            "head": errors @ self.pooled,
            "head_bias": errors.sum(keepdims=True),
        }


def initial_weights(rng: np.random.Generator, hidden_size: int) -> Weights:
    """Initialise a network with passage encodings of size ``hidden_size``. Untrained, it scores every input 0.5."""
    return {
        "encoder": rng.normal(0, 0.1, (N_FEATURES, hidden_size)),
        "encoder_bias": np.zeros(hidden_size),
        "content": rng.normal(0, hidden_size**-0.5, (hidden_size, hidden_size)),
        "gate": rng.normal(0, hidden_size**-0.5, (hidden_size, hidden_size)),
        "attention": np.zeros(hidden_size),
        "head": np.zeros(hidden_size),
        "head_bias": np.zeros(1),
    }


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier. Null or blank text is scored as one empty passage. With no labels, all scores are 0.5."""

    weights: Weights
    passage_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        passage_words: int = 64,
        hidden_size: int = 24,
        steps: int = 1500,
        batch_size: int = 64,
        rate: float = 0.01,
        weight_decay: float = 3e-5,
        max_rows: int = 10_000,
        max_bytes: int = 32 << 20,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on the 0/1 column ``label`` of ``labels``, joined to ``docs`` on ``doc_id``.

        The sample is capped at ``max_rows`` whole documents and ``max_bytes`` of text. Executors extract the features,
        and only those are collected to the driver for ``steps`` Adam updates with a linearly decaying learning ``rate``.
        """
        with scratch_tables(docs.sparkSession, "quality-sample") as store:
            sample = sample_labelled_documents(
                docs, labels, label, max_rows, max_bytes, store
            )
            bags = sample.mapInArrow(
                lambda batches: _build_feature_bags(batches, passage_words),
                "draw long, label int, bag binary",
            )
            bags = bags.toArrow().sort_by("draw")
        buffer, byte_offsets = to_buffer_and_offsets(bags["bag"])
        features = np.frombuffer(buffer, np.float32).reshape(-1, N_FEATURES)
        bounds = byte_offsets // (4 * N_FEATURES)
        targets = bags["label"].to_numpy()
        sizes = np.diff(bounds)

        rng = np.random.default_rng(seed)
        init_weights = initial_weights(rng, hidden_size)
        flat_weights = flatten(init_weights)
        optimiser = Adam(rate)
        weights = unflatten(flat_weights, get_shapes(init_weights))
        for step in range(steps if len(targets) else 0):
            batch = rng.choice(
                len(targets), min(batch_size, len(targets)), replace=False
            )
            forward = BagForwardPass(
                weights,
                features[concat_ranges(bounds[batch], sizes[batch])],
                lengths_to_offsets(sizes[batch]),
            )
            optimiser.rate = rate * (1 - step / steps)
            optimiser.step(
                flat_weights,
                flatten(forward.gradient(targets[batch])) + weight_decay * flat_weights,
            )
        return cls(weights, passage_words)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of label 1) and per-passage ``attention`` in text order."""
        prediction = make_text_udf(self._judge, "score double, attention array<float>")(
            col("text")
        )
        return docs.select("doc_id", prediction.alias("judged")).select(
            "doc_id", "judged.*"
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        features, bounds = extract_passage_features(texts, self.passage_words)
        forward = BagForwardPass(self.weights, features, bounds)
        attention = list_column(forward.attention.astype(np.float32), bounds)
        return pa.StructArray.from_arrays(
            [forward.scores, attention], ["score", "attention"]
        )


def _build_feature_bags(
    batches: Iterator[pa.RecordBatch], passage_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        features, bounds = extract_passage_features(chunk["text"], passage_words)
        bags = binary_column(features.ravel(), bounds * features[0].nbytes)
        yield pa.record_batch(
            {"draw": chunk["draw"], "label": chunk["label"], "bag": bags}
        )
