"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often names its target, so a naive classifier learns to treat any mention of a group as toxic. To reduce
this bias, each labelled sentence containing an identity term is paired with counterfactuals that substitute other
groups, and the squared logit difference is added to the loss. This penalises features that depend on the identity term.

The model is a sparse logistic regression on binary indicators of whether each word, stem and bigram occurs and whether
it repeats. Weights are non-negative, so padding an insult with harmless text cannot hide it. A document's score is the
maximum over its overlapping passages, so weak signals do not accumulate across a long document.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
)

from foreglass.llm.batches import chunks, list_column, make_text_udf
from foreglass.llm.hashing import (
    KeyTable,
    lengths_to_offsets,
    is_run_start,
    distinct,
    mix64,
    segment_ids,
    concat_ranges,
    scatter,
)
from foreglass.llm.identity_terms import IDENTITY_TERMS, Counterfactuals
from foreglass.llm.labels import sample_labelled_documents, sigmoid
from foreglass.llm.texts import ALPHANUMERIC, LOW_BYTE_MASKS, normalise_texts, ngrams
from foreglass.runtime import scratch_tables

log = logging.getLogger(__name__)

# Passages overlap by 50%, so any span of up to half this many words is fully contained in one passage.
PASSAGE_WORDS = 1024
STEM_BYTES = range(4, 9)
PAIRS_PER_BATCH = 256
MAX_NEW_FEATURES = 8
MAX_BIAS = -1.0

# Sample weight for clean passages. It is high because a single false positive rejects the whole document.
CLEAN_WEIGHT = 128

# Convergence tolerances for the weight updates and for the gradients of inactive features, respectively.
TOLERANCE, SLOPE_TOLERANCE = 1e-3, 1e-2


def split_passages(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lower-cased passages and each text's offsets into them. A text with no words still yields one passage."""
    texts, stride = normalise_texts(texts), PASSAGE_WORDS // 2
    words = texts.runs(ALPHANUMERIC)
    counts = np.maximum(-(-words.counts // stride) - 1, 1)
    rows = segment_ids(counts)
    first_words = words.bounds[rows] + stride * concat_ranges(
        np.zeros_like(counts), counts
    )
    offsets = np.append(words.starts, texts.size)
    ends = np.minimum(
        offsets[np.minimum(first_words + PASSAGE_WORDS, words.bounds[rows + 1])],
        texts.bounds[rows + 1],
    )
    passages = [
        texts.data[start:end].tobytes()
        for start, end in zip(offsets[first_words].tolist(), ends.tolist())
    ]
    return pa.array(passages, pa.string()), lengths_to_offsets(counts)


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every word, stem and bigram, ignoring case and punctuation."""
    texts = normalise_texts(texts)
    words = texts.runs(ALPHANUMERIC)
    bigrams, first_words, _ = ngrams(words.hashes, words.bounds, 2)
    features = [words.hashes, bigrams]
    rows = [words.rows, words.rows[first_words]]
    prefixes = texts.octets[words.starts]
    for size in STEM_BYTES:
        long_words = np.flatnonzero(words.lengths >= size)
        features.append(mix64(prefixes[long_words] & LOW_BYTE_MASKS[size]))
        rows.append(words.rows[long_words])
    return np.concatenate(features), np.concatenate(rows)


def build_design_matrix(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-zero indices in row order. Feature ``k`` sets column ``2k``, and also ``2k + 1`` if it repeats."""
    features, rows = extract_text_features(texts)
    vocab_indices = KeyTable(vocabulary).find(features)
    matched = np.flatnonzero(vocab_indices >= 0)
    return _nonzero_indices(rows[matched], vocab_indices[matched], len(vocabulary))


def _nonzero_indices(
    rows: np.ndarray, features: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    flat_indices = np.sort(rows * n_features + features)
    return np.divmod(
        distinct(2 * flat_indices + ~is_run_start(flat_indices)), 2 * n_features
    )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted model with a vocabulary of feature hashes, two weights per feature and a bias.

    The logit of a null or blank text is the bias. It is always negative, so a text with no matching features is
    classified as clean. Long texts are not truncated, and are clean only if every passage is clean.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    converged: bool = True

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        pairing: float = 1.0,
        l1_penalty: float = 0.3,
        features_at_once: int = 4096,
        max_sweeps: int = 5000,
        max_rows: int = 20_000,
        max_bytes: int = 48 << 20,
    ) -> ToxicityClassifier:
        """Train on the 0/1 column ``label`` of ``labels``, joined to ``docs`` on ``doc_id``.

        The loss is the weighted cross-entropy over all passages of clean documents and the highest-scoring passage of
        each toxic document, plus ``l1_penalty`` times the sum of the weights, plus ``pairing`` times half the sum of
        squared logit differences when ``identity_terms`` are swapped.

        The training sample is limited to ``max_rows`` whole documents and ``max_bytes`` of text. Coordinate descent
        starts with the top features by likelihood ratio. Spark then computes gradients for the remaining features, and
        those that would reduce the loss are added, ``features_at_once`` at a time, until none remain. If a solver run
        exceeds ``max_sweeps``, training stops with a warning and ``converged`` is set to False.
        """
        with scratch_tables(docs.sparkSession, "toxicity-sample") as materialise:
            sample = sample_labelled_documents(
                docs, labels, label, max_rows, max_bytes, materialise
            )
            # Deduplicate by text, otherwise every word of a frequently duplicated insult would look toxic.
            sample = materialise(
                sample.groupBy("text").agg(
                    F.min("draw").alias("draw"), F.max("label").alias("label")
                )
            )
            examples, pairs = materialise(_build_examples(sample)), materialise(
                _build_counterfactual_pairs(sample, Counterfactuals(identity_terms))
            )
            pairs = pairs if pairing and pairs.count() else None
            model, new_features = cls(
                np.zeros(0, np.int64), np.zeros(0), 0.0
            ), _select_features_by_likelihood_ratio(sample, features_at_once)
            while True:
                vocabulary = np.concatenate([model.vocabulary, new_features])
                occurrences = _collect_feature_occurrences(examples, vocabulary)
                solver = _CoordinateDescent(
                    occurrences,
                    _build_counterfactual_penalty(pairs, vocabulary),
                    pairing,
                    l1_penalty,
                )
                converged = solver.run(
                    np.append(model.weights, np.zeros(2 * len(new_features))),
                    model.bias,
                    max_sweeps,
                )
                model = cls(vocabulary, solver.weights, solver.bias, converged)
                if not converged:
                    log.warning(
                        "The toxicity classifier has not converged after %d sweeps",
                        max_sweeps,
                    )
                    break
                errors = _with_errors(
                    examples, occurrences["example"].to_numpy(), solver.errors()
                )
                errors = (
                    errors.union(model._swap_errors(pairs, pairing))
                    if pairs
                    else errors
                )
                if not len(
                    new_features := _select_features_by_gradient(
                        errors, vocabulary, l1_penalty, features_at_once
                    )
                ):
                    break
        is_active = model.weights.reshape(-1, 2).any(axis=1)
        return cls(
            vocabulary[is_active],
            model.weights[np.repeat(is_active, 2)],
            model.bias,
            converged,
        )

    def probability(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic."""
        return make_text_udf(self._probabilities, "double")(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its toxicity probability as ``score``."""
        return docs.select("doc_id", self.probability(col("text")).alias("score"))

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to documents scoring below ``threshold``, keeping all columns. Requires no shuffle."""
        return docs.filter(self.probability(col("text")) < threshold)

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        passages, offsets = split_passages(texts)
        sums = np.concatenate(
            [
                self._sums(chunk["text"])
                for chunk in chunks([pa.record_batch({"text": passages})])
            ]
        )
        return sigmoid(self.bias + np.maximum.reduceat(sums, offsets[:-1]))

    def _sums(self, texts: pa.Array) -> np.ndarray:
        rows, columns = build_design_matrix(texts, self.vocabulary)
        return np.bincount(rows, self.weights[columns], len(texts)).astype(np.float64)

    def _swap_errors(self, pairs: DataFrame, pairing: float) -> DataFrame:
        """Return both sentences of each pair, with the penalty's gradient with respect to their logit as ``error``."""
        weight_sum = make_text_udf(self._sums, "double")
        logit_diffs = pairs.withColumn(
            "change",
            pairing * (weight_sum(col("original")) - weight_sum(col("swapped"))),
        )
        return logit_diffs.selectExpr(
            "stack(2, original, change, swapped, -change) AS (text, error)"
        )


def _build_examples(sample: DataFrame) -> DataFrame:
    """Return each passage with its document's ``draw`` and ``label``. Materialise before using the ``example`` IDs."""

    def explode_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            passages, offsets = split_passages(chunk["text"])
            yield chunk.select(["draw", "label"]).take(
                segment_ids(np.diff(offsets))
            ).append_column("text", passages)

    examples = sample.mapInArrow(explode_passages, "draw long, label int, text string")
    return examples.withColumn("example", monotonically_increasing_id())


def _build_counterfactual_pairs(
    sample: DataFrame, counterfactuals: Counterfactuals
) -> DataFrame:
    """Pair each ``original`` sentence containing an identity term with each of its ``swapped`` counterfactuals."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = normalise_texts(
            pa.array(list(counterfactuals.others), pa.string())
        ).runs(ALPHANUMERIC)
        terms = KeyTable(distinct(terms.hashes))
        for chunk in chunks(batches):
            words = normalise_texts(chunk["text"]).runs(ALPHANUMERIC)
            matched_texts = chunk["text"].take(
                distinct(words.rows[terms.find(words.hashes) >= 0])
            )
            pairs = (
                pair
                for text in matched_texts.to_pylist()
                for pair in counterfactuals.pairs(text)
            )
            while pair_batch := list(islice(pairs, PAIRS_PER_BATCH)):
                yield pa.record_batch(
                    list(map(pa.array, zip(*pair_batch))), ["original", "swapped"]
                )

    return sample.select("text").mapInArrow(
        generate_pairs, "original string, swapped string"
    )


def _select_features_by_likelihood_ratio(sample: DataFrame, limit: int) -> np.ndarray:
    """Return the top features by likelihood ratio among those whose toxic document rate exceeds the base rate."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            features, rows = extract_text_features(chunk["text"])
            unique_indices = np.unique(features + scatter(rows), return_index=True)[1]
            features, feature_indices, counts = np.unique(
                features[unique_indices], return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                feature_indices, chunk["label"].to_numpy()[rows[unique_indices]]
            ).astype(np.int64)
            yield pa.record_batch(
                {"feature": features.view(np.int64), "n": counts, "toxic": toxic_counts}
            )

    n_rows, n_toxic = sample.agg(count("*"), count_if(col("label") == 1)).first()
    base_rate = (n_toxic + 0.5) / (n_rows + 1)
    counts = sample.mapInArrow(
        count_documents, "feature long, n long, toxic long"
    ).groupBy("feature")
    counts = counts.agg(
        F.sum("n").alias("n"), (F.sum("toxic") / F.sum("n")).alias("rate")
    )
    rate = col("rate")
    divergence = rate * F.log(rate / base_rate) + coalesce(
        (1 - rate) * F.log((1 - rate) / (1 - base_rate)), lit(0)
    )
    top_features = (
        counts.filter(rate > base_rate)
        .orderBy((col("n") * divergence).desc(), "feature")
        .limit(limit)
    )
    return np.array([row["feature"] for row in top_features.collect()], np.int64)


def _with_errors(
    examples: DataFrame, example_ids: np.ndarray, errors: np.ndarray
) -> DataFrame:
    """Return each example's ``text``, with the loss gradient with respect to its logit as ``error``."""

    @arrow_udf("double")
    def lookup_error(ids: pa.Array) -> pa.Array:
        return pa.array(errors[KeyTable(example_ids).find(ids.to_numpy())])

    return examples.select("text", lookup_error("example").alias("error"))


def _select_features_by_gradient(
    errors: DataFrame, vocabulary: np.ndarray, l1_penalty: float, limit: int
) -> np.ndarray:
    """Return the features outside ``vocabulary`` that would reduce the loss, most negative gradient first.

    Only the few texts with a negative error can increase a weight, so candidates are selected from those texts first
    and the full gradient is computed only for the candidates.
    """
    reduces_loss = col("slope") < -(l1_penalty + SLOPE_TOLERANCE)
    negative_gradients = _compute_feature_gradients(
        errors.filter("error < 0"), vocabulary, among=False
    )
    candidates = (
        negative_gradients.filter(reduces_loss)
        .select("feature")
        .toArrow()["feature"]
        .unique()
        .to_numpy()
    )
    if not len(candidates):
        return candidates
    top_features = (
        _compute_feature_gradients(errors, candidates, among=True)
        .filter(reduces_loss)
        .orderBy(F.round("slope", 6), "feature")
        .limit(limit)
    )
    return top_features.toArrow()["feature"].unique().to_numpy()


def _compute_feature_gradients(
    errors: DataFrame, feature_filter: np.ndarray, among: bool
) -> DataFrame:
    """Sum the errors for each feature's occurrence and repeat indicators.

    Features in ``feature_filter`` are the only ones included if ``among`` is True, and are excluded otherwise.
    """

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = KeyTable(feature_filter)
        for chunk in chunks(batches):
            features, rows = extract_text_features(chunk["text"])
            selected = np.flatnonzero((lookup.find(features) >= 0) == among)
            hashes, feature_indices = np.unique(
                features[selected].view(np.int64), return_inverse=True
            )
            rows, columns = _nonzero_indices(
                rows[selected], feature_indices, len(hashes)
            )
            gradients = np.bincount(columns, chunk["error"].to_numpy()[rows]).astype(
                np.float64
            )
            nonzero = np.flatnonzero(gradients)
            yield pa.record_batch(
                {
                    "feature": hashes[nonzero // 2],
                    "recurs": nonzero % 2,
                    "slope": gradients[nonzero],
                }
            )

    partial_sums = errors.mapInArrow(
        sum_errors, "feature long, recurs long, slope double"
    )
    return partial_sums.groupBy("feature", "recurs").agg(F.sum("slope").alias("slope"))


def _collect_feature_occurrences(
    examples: DataFrame, vocabulary: np.ndarray
) -> pa.Table:
    def get_column_indices(texts: pa.Array) -> pa.Array:
        rows, columns = build_design_matrix(texts, vocabulary)
        return list_column(
            columns.astype(np.int32), np.searchsorted(rows, np.arange(len(texts) + 1))
        )

    columns = make_text_udf(get_column_indices, "array<int>")(col("text"))
    occurrences = examples.select(
        "draw", "example", "label", columns.alias("columns")
    ).toArrow()
    return occurrences.sort_by([("draw", "ascending"), ("example", "ascending")])


def _build_counterfactual_penalty(
    pairs: DataFrame | None, vocabulary: np.ndarray
) -> pa.Table:
    """Build the sparse matrix Q, sorted by row, such that ``w Q w`` is the sum of squared logit differences."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for pair_batch in (
            batch[start : start + PAIRS_PER_BATCH]
            for batch in batches
            for start in range(0, len(batch), PAIRS_PER_BATCH)
        ):
            _add_outer_products(
                totals,
                [
                    text
                    for pair in zip(*pair_batch.to_pydict().values())
                    for text in pair
                ],
                vocabulary,
            )
        entries = np.array(
            [(*cell, total) for cell, total in totals.items()], np.int64
        ).reshape(-1, 3)
        yield pa.record_batch(list(entries.T), ["row", "column", "total"])

    if pairs is None:
        return pa.Table.from_batches(sum_outer_products(iter(())))
    entries = pairs.mapInArrow(sum_outer_products, "row long, column long, total long")
    totals = entries.groupBy("row", "column").agg(F.sum("total").alias("total"))
    return totals.toArrow().sort_by([("row", "ascending"), ("column", "ascending")])


def _add_outer_products(
    totals: Counter, sentences: Sequence[str], vocabulary: np.ndarray
) -> None:
    """Add the outer product of each feature difference. Originals and counterfactuals alternate in ``sentences``."""
    rows, columns = build_design_matrix(pa.array(sentences), vocabulary)
    feature_sets = [
        set(columns[start:end])
        for start, end in pairwise(np.searchsorted(rows, np.arange(len(sentences) + 1)))
    ]
    for original, swapped in zip(feature_sets[::2], feature_sets[1::2]):
        for row, column in product(original ^ swapped, repeat=2):
            totals[row, column] += (
                1 if (row in original) == (column in original) else -1
            )


class _CoordinateDescent:
    """Coordinate descent solver that takes damped Newton steps over a working set of features.

    Each sweep adds the inactive features with the most negative gradients to the working set. Before each sweep, a
    toxic document's sample weight is split equally among its highest-scoring passages; its other passages get zero.
    """

    def __init__(
        self,
        occurrences: pa.Table,
        penalty_matrix: pa.Table,
        pairing: float,
        l1_penalty: float,
    ):
        columns = pc.list_flatten(occurrences["columns"]).to_numpy()
        order = np.argsort(columns, kind="stable")
        self.columns = columns[order]
        self.rows = segment_ids(
            pc.list_value_length(occurrences["columns"]).to_numpy()
        )[order]
        self.swap_rows = penalty_matrix["row"].to_numpy()
        self.swap_columns = penalty_matrix["column"].to_numpy()
        self.swap_values = pairing * penalty_matrix["total"].to_numpy()
        self.sparsity = l1_penalty
        # Append a synthetic clean example with no features so the bias is well defined for any label distribution.
        self.labels = np.append(occurrences["label"].to_numpy(), 0)
        is_doc_start = np.append(is_run_start(occurrences["draw"].to_numpy()), True)
        self.firsts = np.flatnonzero(is_doc_start)
        self.documents = np.cumsum(is_doc_start) - 1

    def run(self, weights: np.ndarray, bias: float, max_sweeps: int) -> bool:
        """Run coordinate descent from the given weights and bias, and return whether it converged."""
        self.weights, self.bias = weights, bias
        self.bounds = np.searchsorted(self.columns, np.arange(len(weights) + 1))
        self.swap_bounds = np.searchsorted(self.swap_rows, np.arange(len(weights) + 1))
        self.sums = np.bincount(
            self.rows, weights[self.columns], len(self.labels)
        ).astype(np.float64)
        for _ in range(max_sweeps):
            is_doc_max = (
                self.sums
                >= np.maximum.reduceat(self.sums, self.firsts)[self.documents] - 1e-9
            )
            n_ties = np.add.reduceat(is_doc_max, self.firsts)[self.documents]
            self.shares = np.where(self.labels, is_doc_max / n_ties, CLEAN_WEIGHT)
            bias_step = min(
                _newton_step(*self._derivatives(slice(None))), MAX_BIAS - self.bias
            )
            self.bias += bias_step
            working_set = [*np.flatnonzero(self.weights), *self._steepest_idle()]
            if (
                max(
                    [
                        abs(bias_step),
                        *(abs(self._update(feature)) for feature in working_set),
                    ]
                )
                < TOLERANCE
            ):
                return True
        return False

    def errors(self) -> np.ndarray:
        """Return the gradient of the weighted cross-entropy with respect to each example's logit."""
        return self.shares * (sigmoid(self.bias + self.sums) - self.labels)

    def _derivatives(self, rows: np.ndarray | slice) -> tuple[float, float]:
        probabilities = sigmoid(self.bias + self.sums[rows])
        sample_weights = self.shares[rows]
        curvatures = sample_weights * probabilities * (1 - probabilities)
        return (
            sample_weights * (probabilities - self.labels[rows])
        ).sum(), curvatures.sum()

    def _steepest_idle(self) -> np.ndarray:
        gradients = (
            np.diff(np.append(0, self.errors()[self.rows]).cumsum()[self.bounds])
            + self.sparsity
        )
        gradients += np.bincount(
            self.swap_rows,
            self.swap_values * self.weights[self.swap_columns],
            len(gradients),
        )
        candidates = np.flatnonzero((self.weights == 0) & (gradients < 0))
        return candidates[np.argsort(gradients[candidates], kind="stable")][
            : MAX_NEW_FEATURES + np.count_nonzero(self.weights) // 4
        ]

    def _update(self, feature: int) -> float:
        rows = self.rows[self.bounds[feature] : self.bounds[feature + 1]]
        penalty_slice = slice(self.swap_bounds[feature], self.swap_bounds[feature + 1])
        columns = self.swap_columns[penalty_slice]
        values = self.swap_values[penalty_slice]
        gradient, curvature = self._derivatives(rows)
        gradient += values @ self.weights[columns] + self.sparsity
        step = max(
            _newton_step(gradient, curvature + values[columns == feature].sum()),
            -self.weights[feature],
        )
        self.weights[feature] += step
        self.sums[rows] += step
        return step


def _newton_step(slope: float, curvature: float) -> float:
    return min(max(-slope / (curvature + 1e-6), -1.0), 1.0)
